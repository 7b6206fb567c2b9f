SELECT date_trunc('month', make_timestamp(epoch_us(started_at)))::DATE AS run_month, stage, count(*) AS records,
       count(DISTINCT execution_id) AS runs, count(*) FILTER (status = 'failure') AS failures,
       count(*) FILTER (status = 'warning') AS warnings, count(*) FILTER (status = 'skipped') AS skips,
       coalesce(sum(record_count), 0)::BIGINT AS record_total, count(*) - count(duration) AS unfinished,
       median(duration) AS median_seconds, count(*) FILTER (duration > 1800) AS over_target
FROM (
    SELECT DISTINCT * EXCLUDE (log_id),
           if(ended_at >= started_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6, NULL) AS duration
    FROM execution_log
)
GROUP BY ALL
