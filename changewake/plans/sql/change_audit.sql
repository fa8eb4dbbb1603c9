SELECT kind, field_name, count(*) AS changes, min(evt_time) AS first_seen, max(evt_time) AS last_seen
FROM (
    SELECT 'field' AS kind, unnest(map_keys(full_document)) AS field_name, evt_time FROM feed_changes
    UNION ALL
    SELECT 'delete', '', evt_time FROM feed_changes WHERE operation_type = 'delete'
)
GROUP BY ALL
