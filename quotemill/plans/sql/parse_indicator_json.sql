WITH observations AS (
    SELECT payload_id, indicator_code, element ->> '/date' AS day, trim(element ->> '/value') AS number
    FROM (
        SELECT *, unnest(json_extract(if(json_valid(body), body, '{}'), '$.observations[*]')) AS element
        FROM indicator_payloads
    )
)
SELECT payload_id, indicator_code, try_cast(day AS DATE) AS date, try_cast(number AS DOUBLE) AS value
FROM observations
WHERE regexp_full_match(day, '\d{4}-\d\d-\d\d') AND date >= DATE '2020-01-01'
  AND regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(value)
