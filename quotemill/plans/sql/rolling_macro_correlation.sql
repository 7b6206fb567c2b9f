-- uses: level_return_pairs
SELECT *,
       CASE WHEN min(level) OVER latest < max(level) OVER latest
                 AND min(market_return) OVER latest < max(market_return) OVER latest
            THEN corr(level, market_return) OVER latest END AS correlation_252
FROM level_return_pairs
WINDOW latest AS (PARTITION BY indicator_code ORDER BY full_date ROWS 251 PRECEDING)
QUALIFY count(*) OVER latest = 252
