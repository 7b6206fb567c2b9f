-- uses: normalized_bars, normalized_observations, daily_returns, newest_observations
WITH keyed AS (
    SELECT 'raw_daily_price' AS table_name, ticker AS entity, full_date, close_price,
           ticker IN (SELECT ticker FROM symbols) AS is_known
    FROM normalized_bars
    UNION ALL SELECT 'raw_economic_indicator', indicator_code, full_date, NULL,
                     indicator_code IN (SELECT indicator_code FROM indicators) FROM normalized_observations
    UNION ALL SELECT 'fact_daily_price', ticker, full_date, close_price, true FROM daily_returns
    UNION ALL SELECT 'fact_economic_indicator', indicator_code, full_date, NULL, true FROM newest_observations
), counted AS (
    SELECT table_name,
           count(keyed.table_name) FILTER (entity IS NULL OR full_date IS NULL) AS null_key,
           count(entity || full_date) - count(DISTINCT entity || full_date) AS duplicate_key,
           count(entity) FILTER (NOT is_known) AS unknown_entity,
           count(*) FILTER (full_date NOT IN (FROM calendar_days)) AS unknown_date,
           if(table_name LIKE '%price', count(*) FILTER (close_price <= 0), NULL) AS non_positive_close
    FROM unnest(['raw_daily_price', 'raw_economic_indicator', 'fact_daily_price', 'fact_economic_indicator'])
         AS audited (table_name)
    LEFT JOIN keyed USING (table_name)
    GROUP BY table_name
)
SELECT table_name, rule, violations, if(violations = 0, 'pass', 'warn') AS result
FROM counted
UNPIVOT (violations FOR rule IN (null_key, duplicate_key, unknown_entity, unknown_date, non_positive_close))
