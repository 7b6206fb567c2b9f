-- uses: daily_returns
SELECT market, full_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY market, full_date, side ORDER BY abs(daily_return) DESC, ticker))::INT AS place,
       ticker, daily_return
FROM daily_returns
WHERE daily_return <> 0
QUALIFY place <= 10
