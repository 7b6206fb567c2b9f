-- uses: symbols
-- The quality report without its free text.
WITH counted (check_type, target_table, target_field, issue_count) AS (
    SELECT 'missing', 'raw_universe', 'ticker', count(*) - count(ticker) FROM raw_universe
    UNION ALL SELECT 'duplicate', 'raw_universe', 'ticker+index_source',
                     count(*) - count(DISTINCT (ticker, index_source)) FROM raw_universe
    UNION ALL SELECT 'missing', 'raw_daily_price', 'date', count(*) - count(date) FROM raw_daily_price
    UNION ALL SELECT 'missing', 'raw_daily_price', 'symbol', count(*) - count(symbol) FROM raw_daily_price
    UNION ALL SELECT 'missing', 'raw_daily_price', 'close',
                     count(*) FILTER (close IS NULL OR isnan(close)) FROM raw_daily_price
    UNION ALL SELECT 'outlier', 'raw_daily_price', 'close', count(*) FILTER (close <= 0) FROM raw_daily_price
    UNION ALL SELECT 'duplicate', 'raw_daily_price', 'symbol+date',
                     count(*) - count(DISTINCT (symbol, date)) FROM raw_daily_price
    UNION ALL SELECT 'completeness', 'raw_daily_price', 'symbol',
                     count(*) FILTER (NOT EXISTS (FROM raw_daily_price WHERE symbol = ticker))
              FROM symbols HAVING count(*) > 0
    UNION ALL SELECT 'missing', 'raw_economic_indicator', 'date', count(*) - count(date) FROM raw_economic_indicator
    UNION ALL SELECT 'missing', 'raw_economic_indicator', 'indicator_code',
                     count(*) - count(indicator_code) FROM raw_economic_indicator
    UNION ALL SELECT 'missing', 'raw_economic_indicator', 'value',
                     count(*) FILTER (value IS NULL OR isnan(value)) FROM raw_economic_indicator
    UNION ALL SELECT 'duplicate', 'raw_economic_indicator', 'indicator_code+date',
                     count(*) - count(DISTINCT (indicator_code, date)) FROM raw_economic_indicator
)
SELECT check_type, target_table, target_field, if(issue_count = 0, 'pass', 'warn') AS result, issue_count
FROM counted
