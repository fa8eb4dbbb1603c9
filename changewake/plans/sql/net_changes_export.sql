WITH exported AS (
    SELECT order_id, change_id AS old_change_id, amount AS old_amount
    FROM warehouse
    WHERE loaded_at < TIMESTAMPTZ '2024-02-05 00:00:00Z'
    QUALIFY turn = max(turn) OVER (PARTITION BY order_id) AND op != 'D'
),
present AS (
    SELECT order_id, change_id AS new_change_id, amount AS new_amount
    FROM warehouse
    QUALIFY turn = max(turn) OVER (PARTITION BY order_id) AND op != 'D'
)
SELECT
    order_id,
    CASE WHEN old_change_id IS NULL THEN 'insert' WHEN new_change_id IS NULL THEN 'delete'
        ELSE 'update' END AS net_change,
    old_change_id, old_amount, new_change_id, new_amount
FROM exported FULL JOIN present USING (order_id)
WHERE old_change_id IS DISTINCT FROM new_change_id
