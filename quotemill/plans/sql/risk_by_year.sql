-- uses: daily_returns
SELECT ticker, year, count(*) AS trading_days,
       round(sqrt(252 * var_samp(move)), 4) + 0.0 AS annualized_volatility,
       round(252 * avg(move), 4) + 0.0 AS annualized_return,
       round(min(fall), 4) + 0.0 AS max_drawdown
FROM (
    SELECT ticker, year(full_date) AS year, price / nullif(lag(price) OVER series, 0) - 1 AS move,
           price / nullif(max(price) OVER series, 0) - 1 AS fall
    FROM daily_returns
    WINDOW series AS (PARTITION BY ticker, year(full_date) ORDER BY full_date)
)
GROUP BY ALL
