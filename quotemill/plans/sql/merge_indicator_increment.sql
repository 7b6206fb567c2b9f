-- uses: collect_indicators, newest_observations
WITH rebuilt AS (
    SELECT DISTINCT ON (indicator_code, full_date) *
    FROM (FROM newest_observations UNION ALL SELECT indicator_code, date, value, collected_at FROM collect_indicators)
    SEMI JOIN indicators USING (indicator_code) SEMI JOIN calendar_days USING (full_date)
    ORDER BY indicator_code, full_date, collected_at DESC, value DESC
)
SELECT indicator_code, full_date, rebuilt.value, earlier.value AS previous_value, rebuilt.collected_at,
       CASE WHEN earlier.value IS NULL THEN 'inserted'
            WHEN earlier.value = rebuilt.value THEN 'unchanged' ELSE 'revised' END AS change
FROM rebuilt LEFT JOIN newest_observations AS earlier USING (indicator_code, full_date)
