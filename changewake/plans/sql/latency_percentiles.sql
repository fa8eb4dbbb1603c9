WITH delays (stage, delay) AS (
    SELECT unnest(['event_to_stage', 'stage_to_load', 'event_to_load']), NULL
    UNION ALL
    SELECT 'event_to_stage', (epoch_us(processed_at) - epoch_us(evt_time)) / 1e6 FROM warehouse
    UNION ALL
    SELECT 'stage_to_load', (epoch_us(loaded_at) - epoch_us(processed_at)) / 1e6 FROM warehouse
    UNION ALL
    SELECT 'event_to_load', (epoch_us(loaded_at) - epoch_us(evt_time)) / 1e6 FROM warehouse
)
SELECT
    stage,
    count(delay) AS measured,
    quantile_cont(delay, 0.5) AS p50_sec,
    quantile_cont(delay, 0.95) AS p95_sec,
    quantile_cont(delay, 0.99) AS p99_sec,
    max(delay) AS max_sec,
    count(*) FILTER (delay > 5) AS breaches
FROM delays
GROUP BY stage
