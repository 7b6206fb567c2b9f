-- uses: observation_versions, weekdays
SELECT DISTINCT ON (indicator_code, day.full_date)
       indicator_code, day.full_date, known.full_date AS observation_date, value,
       (day.full_date - known.full_date)::INT AS age_days
FROM weekdays AS day
JOIN observation_versions AS known
    ON known.full_date <= day.full_date AND make_timestamp(epoch_us(collected_at))::DATE <= day.full_date
ORDER BY indicator_code, day.full_date, known.full_date DESC, collected_at DESC, value DESC
