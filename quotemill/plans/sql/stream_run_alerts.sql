SELECT log_id, check_id, execution_id, stage, status, check_type, target_table, result
FROM execution_log JOIN data_quality_log USING (execution_id)
WHERE status IN ('failure', 'warning') AND result IN ('warn', 'fail')
  AND epoch_us(checked_at) - epoch_us(started_at) BETWEEN 0 AND 6 * 3600e6
