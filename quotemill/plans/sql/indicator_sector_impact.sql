-- uses: daily_returns, newest_observations
WITH monthly AS (
    SELECT indicator_code, 12 * year(full_date) + month(full_date) AS month_no, arg_max(value, full_date) AS value
    FROM newest_observations
    GROUP BY ALL
), changes AS (
    SELECT now.indicator_code, now.month_no, now.value - earlier.value AS x
    FROM monthly AS now
    JOIN monthly AS earlier ON now.indicator_code = earlier.indicator_code AND now.month_no = earlier.month_no + 1
), sector_returns AS (
    SELECT sector, 12 * year(full_date) + month(full_date) AS month_no, 21 * avg(daily_return) AS y
    FROM daily_returns
    WHERE sector IS NOT NULL AND daily_return IS NOT NULL
    GROUP BY ALL
)
SELECT indicator_code, sector, count(*) AS months, if(max(x) - min(x) >= 1e-9, regr_slope(y, x), NULL) AS impact,
       if(max(x) - min(x) >= 1e-9 AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM changes JOIN sector_returns USING (month_no)
GROUP BY ALL
