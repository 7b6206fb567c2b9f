-- uses: catalog_entries, indicators
SELECT entry.entry_id, code,
       CASE WHEN coalesce(indicator_code, '') = '' THEN 'no_code' WHEN name IS NULL THEN 'no_name'
            WHEN entry.source IS NULL THEN 'no_source' ELSE 'repeated' END AS reason,
       indicators.entry_id AS used_entry_id
FROM catalog_entries AS entry LEFT JOIN indicators USING (indicator_code)
WHERE entry.entry_id NOT IN (SELECT entry_id FROM indicators)
