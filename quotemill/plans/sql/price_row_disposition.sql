-- uses: normalized_bars, symbols, calendar_days
SELECT date_trunc('month', collected_day)::DATE AS collected_month, disposition, count(*) AS row_count,
       count(DISTINCT nullif(ticker, '')) AS symbols
FROM (
    SELECT *,
           CASE WHEN symbol IS NULL OR full_date IS NULL THEN 'null_key'
                WHEN ticker NOT IN (SELECT ticker FROM symbols) THEN 'off_roster'
                WHEN full_date NOT IN (FROM calendar_days) THEN 'out_of_calendar'
                WHEN row_number() OVER (PARTITION BY ticker, full_date ORDER BY collected_at DESC) = 1 THEN 'kept'
                ELSE 'superseded' END AS disposition
    FROM normalized_bars
)
GROUP BY ALL
