WITH versions AS (
    SELECT 1 AS step, 'feed' AS hop, change_id, order_id, op, amount FROM feed_changes
    UNION ALL SELECT 2, 'topic', change_id, order_id, op, amount FROM topic_changes
    UNION ALL SELECT 3, 'stage', change_id, order_id, op, amount FROM staged_changes
    UNION ALL SELECT 4, 'warehouse', change_id, order_id, op, amount FROM warehouse
),
furthest AS (
    SELECT
        change_id, max_by(hop, step) AS last_hop, max_by(order_id, step) AS order_id,
        max_by(op, step) AS op, count(DISTINCT (order_id, op, amount)) > 1 AS altered
    FROM versions
    GROUP BY change_id
),
captured AS (
    SELECT change_id, count(*) AS copies, min(captured_at) AS first_captured_at
    FROM keyed_feed
    GROUP BY change_id
),
published AS (
    SELECT
        change_id, count(*) OVER (PARTITION BY change_id) AS copies,
        topic_partition, msg_offset, published_at AS first_published_at
    FROM valid_records
    QUALIFY arrival = min(arrival) OVER (PARTITION BY change_id)
),
processed AS (
    SELECT change_id, count(*) AS copies, min(processed_at) AS first_processed_at
    FROM staged_events
    GROUP BY change_id
)
SELECT
    furthest.*,
    coalesce(captured.copies, 0) AS captured_copies,
    coalesce(published.copies, 0) AS published_copies,
    coalesce(processed.copies, 0) AS staged_copies,
    first_captured_at, topic_partition, msg_offset, first_published_at, first_processed_at, loaded_at
FROM furthest
LEFT JOIN captured USING (change_id)
LEFT JOIN published USING (change_id)
LEFT JOIN processed USING (change_id)
LEFT JOIN (SELECT change_id, loaded_at FROM orders_analytics) USING (change_id)
