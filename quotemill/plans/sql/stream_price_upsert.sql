-- uses: daily_returns
SELECT ticker, full_date, open_price, high_price, low_price, close_price, adj_close, volume, collected_at
FROM daily_returns
