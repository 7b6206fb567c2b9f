-- uses: symbols, normalized_bars
SELECT bar.ticker AS symbol, count(*) AS row_count, min(full_date) AS first_date, max(full_date) AS last_date,
       any_value(symbols.ticker) AS roster_match
FROM normalized_bars AS bar LEFT JOIN symbols ON symbols.ticker = replace(bar.ticker, '.', '-')
WHERE bar.ticker <> '' AND bar.ticker NOT IN (SELECT ticker FROM symbols)
GROUP BY bar.ticker
