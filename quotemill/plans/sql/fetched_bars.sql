-- uses: collect_prices, calendar_days
-- The winning version of each newly landed bar.
SELECT symbol AS ticker, full_date, open AS open_price, high AS high_price, low AS low_price, close AS close_price,
       adj_close, volume, collected_at
FROM collect_prices JOIN calendar_days ON date = full_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, full_date
    ORDER BY collected_at DESC, close_price DESC NULLS LAST, adj_close DESC NULLS LAST, open_price DESC NULLS LAST,
             high_price DESC NULLS LAST, low_price DESC NULLS LAST, volume DESC NULLS LAST
)
