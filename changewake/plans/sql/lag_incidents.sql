WITH buckets AS (
    SELECT
        time_bucket(INTERVAL 5 MINUTE, loaded_at) AS bucket,
        count(*) AS loads, count(*) FILTER (lag_sec > 5) AS slow, max(lag_sec) AS worst,
        slow * 2 > loads AS bad
    FROM (SELECT *, (epoch_us(loaded_at) - epoch_us(evt_time)) / 1e6 AS lag_sec FROM warehouse)
    WHERE evt_time IS NOT NULL
    GROUP BY bucket
),
islands AS (
    SELECT
        *,
        row_number() OVER (ORDER BY bucket) - row_number() OVER (PARTITION BY bad ORDER BY bucket)
            AS island
    FROM buckets
)
SELECT
    min(bucket) AS started_at, max(bucket) + INTERVAL 5 MINUTE AS ended_at,
    sum(loads)::BIGINT AS changes, sum(slow)::BIGINT AS slow_changes, max(worst) AS max_lag_sec
FROM islands
WHERE bad
GROUP BY island
