SELECT *, upper(regexp_replace(code, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS indicator_code
FROM indicator_catalog
