SELECT
    time_bucket(INTERVAL 1 HOUR, evt_time) AS window_start,
    op,
    count(*) AS records,
    count(DISTINCT change_id) AS changes,
    count(DISTINCT change_id) FILTER (is_high_value) AS high_value_changes,
    max(amount) FILTER (isfinite(amount)) AS max_amount
FROM valid_records
WHERE evt_time IS NOT NULL
GROUP BY ALL
