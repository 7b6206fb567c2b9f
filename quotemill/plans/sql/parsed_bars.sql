-- uses: quote_cells, csv_cells
WITH numeric_cells AS (
    SELECT *, [if(regexp_full_match(trim(cell), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(cell AS DOUBLE)), trim(cell), NULL) FOR cell IN cells] AS numbers
    FROM (FROM quote_cells UNION ALL FROM csv_cells)
)
SELECT payload_id, symbol, date, numbers[1]::DOUBLE AS open, numbers[2]::DOUBLE AS high, numbers[3]::DOUBLE AS low,
       numbers[4]::DOUBLE AS close, numbers[5]::DOUBLE AS adj_close,
       if(numbers[6]::DOUBLE % 1 = 0, try_cast(numbers[6] AS BIGINT), NULL) AS volume, source, collected_at
FROM numeric_cells JOIN price_payloads USING (payload_id)
