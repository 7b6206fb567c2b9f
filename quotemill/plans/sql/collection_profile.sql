SELECT table_name, grouping(group_value) = 1 AS is_total, group_value, count(collected_at) AS row_count,
       count(DISTINCT entity) AS entities, min(date) AS first_date, max(date) AS last_date,
       max(collected_at) AS last_collected_at
FROM unnest(['raw_daily_price', 'raw_universe', 'raw_economic_indicator']) AS profiled (table_name)
LEFT JOIN (
    SELECT 'raw_daily_price' AS table_name, source AS group_value, symbol AS entity, date, collected_at
    FROM raw_daily_price
    UNION ALL SELECT 'raw_universe', index_source, ticker, NULL, collected_at FROM raw_universe
    UNION ALL SELECT 'raw_economic_indicator', indicator_code, indicator_code, date, collected_at
    FROM raw_economic_indicator
) USING (table_name)
GROUP BY table_name, ROLLUP (group_value)
HAVING is_total OR row_count > 0
