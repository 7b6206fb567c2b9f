-- uses: roster_listings, normalized_bars
SELECT ticker, count(DISTINCT index_source) AS index_count,
       (SELECT count(*) FROM normalized_bars AS bar WHERE bar.ticker = listing.ticker) AS respelled_rows
FROM roster_listings AS listing
WHERE NOT EXISTS (FROM raw_daily_price WHERE symbol = ticker)
GROUP BY ticker
