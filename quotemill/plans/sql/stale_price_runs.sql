-- uses: daily_returns
SELECT ticker, min(full_date) AS first_date, max(full_date) AS last_date, count(*) AS bars, price
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY full_date)
              - row_number() OVER (PARTITION BY ticker, price ORDER BY full_date) AS other_prices_before
    FROM daily_returns
    WHERE price IS NOT NULL
)
GROUP BY ticker, price, other_prices_before
HAVING count(*) >= 5
