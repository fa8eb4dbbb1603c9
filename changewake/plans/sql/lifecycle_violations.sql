SELECT
    change_id, order_id, evt_time, op,
    lag(op) OVER (PARTITION BY order_id ORDER BY turn) AS previous_op,
    CASE
        WHEN previous_op IS NULL AND op != 'I' THEN 'no_insert'
        WHEN previous_op != 'D' AND op = 'I' THEN 'repeated_insert'
        WHEN previous_op = 'D' AND op != 'I' THEN 'after_delete'
    END AS violation
FROM warehouse
WHERE evt_time IS NOT NULL
QUALIFY violation IS NOT NULL
