-- uses: normalized_bars, symbols, calendar_days
SELECT ticker, full_date, count(*) AS versions, count(DISTINCT [close_price]) AS distinct_closes,
       first(close_price ORDER BY collected_at, close_price DESC NULLS LAST) AS first_close,
       first(close_price ORDER BY collected_at DESC, close_price DESC NULLS LAST) AS final_close,
       final_close / nullif(first_close, 0) - 1 AS revision,
       min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
FROM normalized_bars JOIN symbols USING (ticker) JOIN calendar_days USING (full_date)
GROUP BY ticker, full_date
HAVING distinct_closes > 1
