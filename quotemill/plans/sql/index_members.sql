-- uses: roster_listings
SELECT index_source, ticker, max(weight) FILTER (isfinite(weight)) AS weight
FROM roster_listings
WHERE index_source <> 'EXTRA'
GROUP BY ALL
