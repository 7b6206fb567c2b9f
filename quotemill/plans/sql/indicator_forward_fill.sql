-- uses: newest_observations, indicators, weekdays
SELECT grid.indicator_code, grid.full_date, seen.value, seen.full_date AS observation_date,
       any_day.value AS value_with_weekends
FROM (SELECT indicator_code, unnest((SELECT list(full_date) FROM weekdays)) AS full_date FROM indicators) AS grid
ASOF LEFT JOIN (SELECT * FROM newest_observations WHERE isodow(full_date) <= 5) AS seen
    ON grid.indicator_code = seen.indicator_code AND grid.full_date >= seen.full_date
ASOF LEFT JOIN newest_observations AS any_day
    ON grid.indicator_code = any_day.indicator_code AND grid.full_date >= any_day.full_date
