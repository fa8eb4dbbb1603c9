WITH tombstones AS (
    FROM warehouse
    QUALIFY turn = max(turn) OVER (PARTITION BY order_id)
        AND op = 'D' AND evt_time < TIMESTAMPTZ '2024-01-29 00:00:00Z'
)
FROM orders_analytics
WHERE order_id NOT IN (SELECT order_id FROM tombstones)
    OR change_id IN (SELECT change_id FROM tombstones)
