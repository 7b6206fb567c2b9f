-- uses: calendar_days, symbols, indicators, daily_returns, newest_observations, mart_macro
SELECT 'dim_date' AS object_name, 'dimension' AS kind, count(*) AS row_count FROM calendar_days
UNION ALL SELECT 'dim_symbol', 'dimension', count(*) FROM symbols
UNION ALL SELECT 'dim_indicator', 'dimension', count(*) FROM indicators
UNION ALL SELECT 'fact_daily_price', 'fact', count(*) FROM daily_returns
UNION ALL SELECT 'fact_economic_indicator', 'fact', count(*) FROM newest_observations
UNION ALL SELECT 'mart_performance', 'view', count(*) FROM daily_returns
UNION ALL SELECT 'mart_risk', 'view', count(DISTINCT ticker) FROM daily_returns
UNION ALL SELECT 'mart_macro', 'view', count(*) FROM mart_macro
