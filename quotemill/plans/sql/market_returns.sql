-- uses: daily_returns
SELECT full_date, avg(daily_return) AS market_return
FROM daily_returns
WHERE daily_return IS NOT NULL
GROUP BY ALL
