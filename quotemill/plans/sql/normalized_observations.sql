SELECT upper(regexp_replace(indicator_code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS indicator_code,
       date AS full_date, value, collected_at
FROM raw_economic_indicator
