SELECT DISTINCT
    topic_partition, msg_offset, processed_at, change_id, published_at,
    (epoch_us(processed_at) - epoch_us(published_at)) / 1e3 AS latency_ms,
    latency_ms < 1000 AS meets_target
FROM valid_records JOIN staged_events USING (change_id)
WHERE latency_ms BETWEEN 0 AND 3600000
