-- uses: indicator_forward_fill, market_returns
SELECT indicator_code, full_date, value AS level, market_return
FROM indicator_forward_fill JOIN market_returns USING (full_date)
WHERE value IS NOT NULL
