-- uses: indicator_forward_fill, market_returns, weekdays
SELECT indicator_code, lead_days, count(*) AS observations,
       CASE WHEN min(value) < max(value) AND min(market_return) < max(market_return)
            THEN corr(value, market_return) END AS correlation
FROM (
    SELECT *, unnest([-21, -5, -1, 0, 1, 5, 21]) AS lead_days
    FROM indicator_forward_fill JOIN weekdays USING (full_date)
    WHERE value IS NOT NULL
) AS level
JOIN (FROM market_returns JOIN weekdays USING (full_date)) AS later ON later.weekday_no = level.weekday_no + lead_days
GROUP BY ALL
