-- uses: daily_returns, weekdays
WITH moves AS (
    SELECT sector, market, weekday_no, avg(daily_return) AS move
    FROM daily_returns JOIN weekdays USING (full_date)
    WHERE daily_return IS NOT NULL
    GROUP BY ALL
)
SELECT a.sector, a.market AS lead_market, b.market AS follow_market, (b.weekday_no - a.weekday_no)::INT AS lag_days,
       count(*) AS observations,
       CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move)
            THEN corr(a.move, b.move) END AS correlation
FROM moves AS a
JOIN moves AS b ON a.sector = b.sector AND a.market <> b.market AND b.weekday_no - a.weekday_no IN (0, 1)
GROUP BY ALL
