-- uses: mart_performance
SELECT ticker, full_date, adj_close_used, daily_return, weekly_return, monthly_return, cumulative_return
FROM mart_performance
