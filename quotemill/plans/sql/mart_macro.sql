-- uses: level_return_pairs, indicators
SELECT indicator_code, indicator_name, unit, count(*) AS observations,
       round(CASE WHEN min(level) < max(level) AND min(market_return) < max(market_return)
            THEN corr(level, market_return) END, 4) + 0.0 AS corr_with_market_return
FROM level_return_pairs JOIN indicators USING (indicator_code)
GROUP BY ALL
