-- uses: daily_returns
SELECT full_date, count(daily_return) AS tickers, count(*) FILTER (daily_return > 0) AS advancers,
       count(*) FILTER (daily_return < 0) AS decliners, avg(daily_return) AS market_return,
       100 * product(1 + coalesce(avg(daily_return), 0)) OVER (ORDER BY full_date) AS market_level
FROM daily_returns
GROUP BY full_date
