SELECT
    order_id,
    min(evt_time) FILTER (op = 'I') AS created_at,
    created_at + INTERVAL 24 HOUR AS deadline,
    min(evt_time) FILTER (op = 'D' OR status = 'COMPLETED') AS settled_at
FROM valid_records
GROUP BY order_id
HAVING deadline < (SELECT max(evt_time) FROM valid_records)
    AND (settled_at IS NULL OR settled_at > deadline)
