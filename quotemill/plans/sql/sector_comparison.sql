-- uses: daily_returns
SELECT CASE WHEN year IS NULL THEN 'all' WHEN quarter IS NULL THEN 'year' ELSE 'quarter' END AS grain,
       sector, year, quarter, count(DISTINCT ticker) AS tickers, count(daily_return) AS observations,
       avg(daily_return) AS avg_daily_return, sum(volume)::BIGINT AS total_volume
FROM (SELECT *, year(full_date) AS year, quarter(full_date) AS quarter FROM daily_returns)
GROUP BY sector, ROLLUP (year, quarter)
