-- uses: mart_performance
SELECT ticker, sector, full_date, daily_return, weekly_return, monthly_return, cumulative_return,
       adj_close_used / nullif(first(adj_close_used) OVER (PARTITION BY ticker ORDER BY full_date), 0) - 1
           AS range_return
FROM mart_performance
WHERE sector IN ('Software', 'Banking') AND full_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'
