-- One row per wanted line of each readable tabular response, with its values as text.
WITH files AS MATERIALIZED (
    SELECT payload_id, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS texts,
           string_split(texts[1], ',') AS headers
    FROM price_payloads
    WHERE source = 'bar_csv'
), lines AS MATERIALIZED (
    SELECT payload_id, headers, string_split(unnest(texts[2:]), ',') AS line FROM files
)
SELECT payload_id,
       try_cast(regexp_extract(line[list_position(headers, 'Date')], '^ *\d{4}-\d\d-\d\d') AS DATE) AS date,
       [line[list_position(headers, name)] FOR name IN ['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume']] AS cells
FROM lines
WHERE list_has_all(headers, ['Date', 'Open', 'High', 'Low', 'Close', 'Volume']) AND date >= DATE '2020-01-01'
