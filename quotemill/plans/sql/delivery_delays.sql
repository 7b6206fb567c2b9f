-- uses: normalized_bars, calendar_days
SELECT source, date_trunc('month', full_date)::DATE AS trading_month, count(*) AS bars,
       count(*) FILTER (delay > 1) AS late_bars, avg(delay) AS mean_delay_days, max(delay)::INT AS max_delay_days
FROM (
    SELECT source, ticker, full_date, min(collected_day - full_date) AS delay
    FROM normalized_bars JOIN calendar_days USING (full_date)
    WHERE ticker <> ''
    GROUP BY source, ticker, full_date
)
GROUP BY ALL
