-- uses: normalized_bars, calendar_days
-- The winning version of each bar, on the roster or not.
SELECT *, coalesce(adj_close, close_price) AS price
FROM normalized_bars JOIN calendar_days USING (full_date)
WHERE ticker <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, full_date
    ORDER BY collected_at DESC, close_price DESC NULLS LAST, adj_close DESC NULLS LAST, open_price DESC NULLS LAST,
             high_price DESC NULLS LAST, low_price DESC NULLS LAST, volume DESC NULLS LAST
)
