-- uses: normalized_bars
SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_key, full_date, year(full_date) AS year,
       quarter(full_date) AS quarter, month(full_date) AS month, dayname(full_date) AS day_of_week,
       isodow(full_date) <= 5 AS is_trading_day
FROM (
    SELECT unnest(generate_series(DATE '2020-01-01', max(collected_day), INTERVAL 1 DAY))::DATE AS full_date
    FROM normalized_bars
)
