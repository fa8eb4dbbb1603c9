WITH pairs AS (
    SELECT
        change_id, order_id, evt_time, full_document AS newer,
        lag(full_document) OVER (PARTITION BY order_id ORDER BY turn) AS older
    FROM feed_changes
    WHERE evt_time IS NOT NULL AND full_document IS NOT NULL
    QUALIFY older IS NOT NULL
)
SELECT
    change_id, field_name, order_id, evt_time,
    CASE
        WHEN NOT map_contains(older, field_name) THEN 'added'
        WHEN NOT map_contains(newer, field_name) THEN 'removed'
        WHEN older[field_name] IS DISTINCT FROM newer[field_name] THEN 'changed'
    END AS diff_kind,
    older[field_name] AS old_value,
    newer[field_name] AS new_value
FROM (SELECT *, unnest(list_distinct(map_keys(older) || map_keys(newer))) AS field_name FROM pairs)
WHERE diff_kind IS NOT NULL
