-- uses: parsed_bars, symbols
SELECT ticker AS symbol, date, open, high, low, close, adj_close, volume, source, collected_at
FROM parsed_bars
JOIN symbols ON ticker = upper(regexp_replace(symbol, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
