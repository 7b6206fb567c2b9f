-- uses: daily_returns
SELECT ticker, full_date, max(price) OVER series AS running_peak, price / nullif(running_peak, 0) - 1 AS drawdown,
       if(count(daily_return) OVER latest = 21, sqrt(252) * stddev_samp(daily_return) OVER latest, NULL)
           AS volatility_21
FROM daily_returns
WINDOW series AS (PARTITION BY ticker ORDER BY full_date), latest AS (series ROWS 20 PRECEDING)
