-- uses: daily_returns
WITH marked AS (
    SELECT ticker, full_date, price,
           coalesce(price < max(price) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS under
    FROM daily_returns
    WHERE price > 0
    WINDOW series AS (PARTITION BY ticker ORDER BY full_date)
), reigns AS (
    SELECT ticker, min(full_date) AS peak_date, first(full_date ORDER BY price, full_date) AS trough_date,
           lead(min(full_date)) OVER (PARTITION BY ticker ORDER BY peaks) AS recovery_date,
           min(price) / max(price) - 1 AS depth, count(*) - 1 AS rows_under_water
    FROM (SELECT *, count(*) FILTER (NOT under) OVER (PARTITION BY ticker ORDER BY full_date) AS peaks FROM marked)
    GROUP BY ticker, peaks
)
SELECT * FROM reigns WHERE rows_under_water > 0
