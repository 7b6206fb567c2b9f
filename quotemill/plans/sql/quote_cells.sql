-- One row per wanted day of each readable quote response, with its values as text.
WITH series AS MATERIALIZED (
    SELECT payload_id, if(json_valid(body), body, '{}') -> '/Time Series (Daily)' AS by_day
    FROM price_payloads
    WHERE source = 'quote_json'
), days AS (
    SELECT DISTINCT ON (payload_id, key) *
    FROM (
        SELECT payload_id, unnest(json_keys(by_day)) AS key, unnest(json_extract(by_day, '$.*')) AS value,
               generate_subscripts(json_keys(by_day), 1) AS place
        FROM series
    )
    WHERE key >= '2020-01-01'
    ORDER BY payload_id, key, place DESC
)
SELECT payload_id, if(regexp_full_match(key, '\d{4}-\d\d-\d\d'), try_cast(key AS DATE), NULL) AS date,
       [value ->> '/1. open', value ->> '/2. high', value ->> '/3. low', value ->> '/4. close', NULL,
        value ->> '/5. volume'] AS cells
FROM days
QUALIFY bool_and(list_has_all(json_keys(value), ['1. open', '2. high', '3. low', '4. close', '5. volume']))
        OVER (PARTITION BY payload_id)
