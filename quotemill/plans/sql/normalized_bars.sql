-- Every raw bar, with a normalized ticker and only finite values.
SELECT symbol, upper(regexp_replace(symbol, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS ticker, date AS full_date,
       if(isfinite(open), open, NULL) AS open_price,
       if(isfinite(high), high, NULL) AS high_price,
       if(isfinite(low), low, NULL) AS low_price,
       if(isfinite(close), close, NULL) AS close_price,
       if(isfinite(adj_close), adj_close, NULL) AS adj_close,
       volume, source, collected_at, make_timestamp(epoch_us(collected_at))::DATE AS collected_day
FROM raw_daily_price
