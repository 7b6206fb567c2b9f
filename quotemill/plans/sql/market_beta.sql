-- uses: daily_returns, market_returns
SELECT ticker, count(*) AS observations,
       if(min(market_return) < max(market_return), regr_slope(daily_return, market_return), NULL) AS beta,
       if(beta IS NULL, NULL, 252 * regr_intercept(daily_return, market_return)) AS annualized_alpha,
       CASE WHEN min(daily_return) < max(daily_return) AND min(market_return) < max(market_return)
            THEN corr(daily_return, market_return) END AS correlation
FROM daily_returns JOIN market_returns USING (full_date)
WHERE daily_return IS NOT NULL
GROUP BY ticker
