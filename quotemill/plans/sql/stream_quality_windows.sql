SELECT source, collected_day, count(*) AS row_count,
       count(*) FILTER (symbol IS NULL OR date IS NULL OR close IS NULL OR isnan(close)) AS missing_rows,
       count(*) FILTER (close <= 0) AS outlier_rows, count(*) - count(DISTINCT (symbol, date)) AS duplicate_rows,
       count(*) FILTER (collected_day - date > 1) AS late_rows
FROM (SELECT *, make_timestamp(epoch_us(collected_at))::DATE AS collected_day FROM raw_daily_price)
GROUP BY ALL
