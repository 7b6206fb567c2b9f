-- uses: daily_returns
SELECT * EXCLUDE (price),
       price / nullif(lag(price) OVER (PARTITION BY ticker, grain ORDER BY period_start), 0) - 1 AS period_return
FROM (
    SELECT ticker, grain, date_trunc(grain, full_date)::DATE AS period_start, count(*) AS bars,
           arg_min(open_price, full_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
           arg_max(close_price, full_date) AS close_price, sum(volume)::BIGINT AS volume,
           arg_max(price, full_date) AS price
    FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM daily_returns)
    GROUP BY ALL
)
