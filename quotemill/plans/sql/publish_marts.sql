-- uses: mart_risk, mart_performance
SELECT ticker, risk.sector, full_date AS last_date, adj_close_used AS last_price, cumulative_return,
       annualized_volatility, max_drawdown,
       if(annualized_volatility IS NULL, NULL,
          rank() OVER (PARTITION BY risk.sector ORDER BY annualized_volatility DESC NULLS LAST)) AS volatility_rank
FROM mart_risk AS risk
JOIN (SELECT DISTINCT ON (ticker) * FROM mart_performance ORDER BY ticker, full_date DESC) USING (ticker)
