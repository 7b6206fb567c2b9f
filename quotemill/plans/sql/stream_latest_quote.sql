-- uses: daily_returns
SELECT ticker, full_date AS last_date, price AS last_price, lag(full_date) OVER series AS previous_date,
       lag(price) OVER series AS previous_price, daily_return, collected_at
FROM daily_returns
WINDOW series AS (PARTITION BY ticker ORDER BY full_date)
QUALIFY lead(full_date) OVER series IS NULL
