SELECT execution_id, count(records) AS stage_rows, count(*) - count(records) AS check_rows,
       count(*) AS distinct_ids, coalesce(sum(records), 0)::BIGINT AS record_total
FROM (
    SELECT execution_id, coalesce(record_count, 0) AS records FROM execution_log
    UNION ALL SELECT execution_id, NULL FROM data_quality_log
)
GROUP BY execution_id
