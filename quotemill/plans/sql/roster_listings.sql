-- Roster rows that have a ticker, normalized.
SELECT * FROM (
    SELECT * REPLACE (upper(regexp_replace(ticker, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS ticker)
    FROM raw_universe
)
WHERE ticker <> ''
