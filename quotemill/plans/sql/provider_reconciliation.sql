-- uses: fetched_bars, daily_returns
WITH spans AS (SELECT ticker, min(full_date) AS first_date, max(full_date) AS last_date FROM fetched_bars GROUP BY ALL),
compared AS (
    SELECT ticker, full_date, abs(kept.close_price - fresh.close_price) AS close_diff,
           CASE WHEN fresh.collected_at IS NULL THEN 'stored' WHEN kept.collected_at IS NULL THEN 'fetched'
                WHEN kept.close_price IS DISTINCT FROM fresh.close_price OR kept.volume IS DISTINCT FROM fresh.volume
                THEN 'different' ELSE 'equal' END AS verdict
    FROM daily_returns AS kept FULL JOIN fetched_bars AS fresh USING (ticker, full_date)
)
SELECT ticker, first_date, last_date, count(*) FILTER (verdict = 'equal') AS "matched",
       count(*) FILTER (verdict = 'different') AS mismatched, count(*) FILTER (verdict = 'stored') AS only_stored,
       count(*) FILTER (verdict = 'fetched') AS only_fetched,
       "matched" / nullif("matched" + mismatched, 0) AS match_rate, max(close_diff) AS max_close_diff
FROM compared JOIN spans USING (ticker)
WHERE full_date BETWEEN first_date AND last_date
GROUP BY ticker, first_date, last_date
