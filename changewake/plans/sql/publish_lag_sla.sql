WITH lags AS (
    SELECT wall_time, (epoch_us(min(published_at)) - epoch_us(wall_time)) / 1e3 AS lag_ms
    FROM feed_changes JOIN valid_records USING (change_id)
    WHERE wall_time IS NOT NULL
    GROUP BY change_id, wall_time
)
SELECT
    time_bucket(INTERVAL 1 HOUR, wall_time) AS hour_start,
    count(*) AS changes,
    count(*) FILTER (lag_ms >= 100) AS missed,
    quantile_cont(lag_ms, 0.5) AS p50_ms,
    quantile_cont(lag_ms, 0.95) AS p95_ms,
    quantile_cont(lag_ms, 0.99) AS p99_ms
FROM lags
GROUP BY ALL
