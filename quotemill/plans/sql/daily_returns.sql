-- uses: newest_bars, symbols
-- The bars of roster tickers, with their attributes and daily returns.
SELECT *, price / nullif(lag(price) OVER (PARTITION BY ticker ORDER BY full_date), 0) - 1 AS daily_return
FROM newest_bars JOIN symbols USING (ticker)
