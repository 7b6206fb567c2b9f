-- The days that reports cover.
SELECT generate_series::DATE AS full_date
FROM generate_series(DATE '2020-01-01', DATE '2024-01-02', INTERVAL 1 DAY)
