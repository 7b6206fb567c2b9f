WITH runs AS (
    SELECT check_type, target_table, target_field, execution_id, min(checked_at) AS run_at,
           bool_or(result <> 'pass') AS is_bad
    FROM data_quality_log
    GROUP BY ALL
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY check_type, target_table, target_field
                              ORDER BY run_at DESC, execution_id DESC) AS age,
           row_number() OVER (PARTITION BY check_type, target_table, target_field, is_bad
                              ORDER BY run_at DESC, execution_id DESC) AS age_among_alike
    FROM runs
)
SELECT check_type, target_table, target_field, arg_max(execution_id, age) AS first_run,
       arg_min(execution_id, age) AS last_run, min(run_at) AS first_at, max(run_at) AS last_at, count(*) AS runs,
       min(age) = 1 AS is_open
FROM numbered
WHERE is_bad
GROUP BY check_type, target_table, target_field, age - age_among_alike
HAVING count(*) >= 3
