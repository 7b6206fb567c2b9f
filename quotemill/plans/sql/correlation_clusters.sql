-- uses: index_pair_correlation, symbols
WITH RECURSIVE linked AS (
    SELECT unnest([ticker_a, ticker_b]) AS one, unnest([ticker_b, ticker_a]) AS other
    FROM index_pair_correlation
    WHERE correlation >= 0.8
), reachable (ticker, one) AS (
    SELECT ticker, ticker FROM symbols
    UNION SELECT ticker, other FROM reachable JOIN linked USING (one)
)
SELECT ticker, min(one) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM linked WHERE linked.one = ticker) AS links
FROM reachable
GROUP BY ticker
