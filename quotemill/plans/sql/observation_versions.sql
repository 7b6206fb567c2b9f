-- uses: normalized_observations, indicators, calendar_days
SELECT *
FROM normalized_observations SEMI JOIN indicators USING (indicator_code) SEMI JOIN calendar_days USING (full_date)
WHERE isfinite(value)
