-- uses: daily_returns, rolling_risk
SELECT ticker, company_name, sector, count(*) AS trading_days,
       round(sqrt(252 * var_samp(daily_return)), 4) + 0.0 AS annualized_volatility,
       round(252 * avg(daily_return), 4) + 0.0 AS annualized_return,
       round(min(drawdown), 4) + 0.0 AS max_drawdown
FROM daily_returns JOIN rolling_risk USING (ticker, full_date)
GROUP BY ALL
