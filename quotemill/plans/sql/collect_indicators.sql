-- uses: parse_indicator_json, catalog_entries
SELECT * FROM (
    SELECT upper(regexp_replace(indicator_code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS indicator_code,
           date, value, source, collected_at
    FROM parse_indicator_json JOIN indicator_payloads USING (payload_id, indicator_code)
)
WHERE indicator_code IN (SELECT indicator_code FROM catalog_entries WHERE indicator_code <> '')
