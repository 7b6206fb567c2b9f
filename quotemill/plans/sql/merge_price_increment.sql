-- uses: fetched_bars, stream_price_upsert
SELECT * EXCLUDE (is_new),
       CASE WHEN NOT is_new THEN 'kept'
            WHEN count(*) OVER (PARTITION BY ticker, full_date) = 1 THEN 'inserted' ELSE 'updated' END AS change
FROM (SELECT *, false AS is_new FROM stream_price_upsert UNION ALL SELECT *, true FROM fetched_bars)
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, full_date
    ORDER BY collected_at DESC, close_price DESC NULLS LAST, adj_close DESC NULLS LAST, open_price DESC NULLS LAST,
             high_price DESC NULLS LAST, low_price DESC NULLS LAST, volume DESC NULLS LAST, is_new
)
