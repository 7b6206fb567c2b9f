-- uses: observation_versions
SELECT DISTINCT ON (indicator_code, full_date) *
FROM observation_versions
ORDER BY indicator_code, full_date, collected_at DESC, value DESC
