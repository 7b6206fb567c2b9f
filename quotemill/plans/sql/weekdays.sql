-- uses: calendar_days
SELECT full_date, row_number() OVER (ORDER BY full_date) AS weekday_no
FROM calendar_days
WHERE isodow(full_date) <= 5
