-- uses: daily_returns
WITH centred AS (
    SELECT *, daily_return - median(daily_return) OVER (PARTITION BY ticker) AS distance FROM daily_returns
)
SELECT ticker, full_date, price, daily_return,
       distance / nullif(median(abs(distance)) OVER (PARTITION BY ticker), 0) AS score
FROM centred
QUALIFY abs(score) > 15
