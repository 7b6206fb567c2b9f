-- uses: daily_returns
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY full_date) AS n FROM daily_returns),
bases AS (SELECT ticker AS base_ticker, n AS base_n, price AS base FROM numbered WHERE price <> 0)
SELECT ticker, company_name, sector, full_date, year(full_date) AS year, quarter(full_date) AS quarter,
       month(full_date) AS month, close_price, price AS adj_close_used, volume, daily_return,
       price / (SELECT base FROM bases WHERE base_ticker = ticker AND base_n = n - 5) - 1 AS weekly_return,
       price / (SELECT base FROM bases WHERE base_ticker = ticker AND base_n = n - 21) - 1 AS monthly_return,
       price / (SELECT base FROM bases WHERE base_ticker = ticker AND base_n = 1) - 1 AS cumulative_return
FROM numbered
