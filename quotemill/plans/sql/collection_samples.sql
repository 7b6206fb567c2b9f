WITH bars AS (SELECT collected_at, * EXCLUDE (collected_at) FROM raw_daily_price)
SELECT * EXCLUDE (collected_at), collected_at
FROM (
    (SELECT 'head' AS "sample", * FROM bars ORDER BY ALL ASC NULLS FIRST LIMIT 3)
    UNION ALL (SELECT 'tail', * FROM bars ORDER BY ALL DESC NULLS LAST LIMIT 3)
)
