-- uses: daily_returns
WITH present AS (SELECT ticker, market, full_date, 1 AS has_bar FROM daily_returns WHERE isodow(full_date) <= 5),
grid AS (
    SELECT *, count(has_bar) OVER (PARTITION BY ticker ORDER BY full_date) AS bars_so_far,
           max(full_date) OVER (PARTITION BY market) AS last_session
    FROM (SELECT DISTINCT ticker, market FROM present)
    JOIN (SELECT DISTINCT market, full_date FROM present) USING (market)
    LEFT JOIN present USING (ticker, market, full_date)
)
SELECT ticker, market, min(full_date) AS gap_start, max(full_date) AS gap_end, count(*) AS sessions_missed,
       bool_or(full_date = last_session) AS is_open
FROM grid
WHERE has_bar IS NULL AND bars_so_far > 0
GROUP BY ticker, market, bars_so_far
