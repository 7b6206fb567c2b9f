-- uses: catalog_entries
-- The indicator dimension without its hashed key.
SELECT DISTINCT ON (indicator_code) indicator_code, name AS indicator_name, source, unit, entry_id
FROM catalog_entries
WHERE indicator_code <> '' AND name IS NOT NULL AND source IS NOT NULL
ORDER BY indicator_code, entry_id
