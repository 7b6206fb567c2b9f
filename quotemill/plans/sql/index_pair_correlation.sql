-- uses: daily_returns, index_members
WITH pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS shared_indices
    FROM index_members AS a JOIN index_members AS b ON a.index_source = b.index_source AND a.ticker < b.ticker
    GROUP BY ALL
)
SELECT ticker_a, ticker_b, shared_indices, count(*) AS observations,
       CASE WHEN min(x) < max(x) AND min(y) < max(y)
            THEN corr(x, y) END AS correlation
FROM pairs
JOIN (SELECT ticker AS ticker_a, full_date, daily_return AS x FROM daily_returns) USING (ticker_a)
JOIN (SELECT ticker AS ticker_b, full_date, daily_return AS y FROM daily_returns) USING (ticker_b, full_date)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 60
