WITH images AS (
    SELECT
        user_id, currency, status, amount,
        arg_max(op, turn) OVER history != 'D' AS live,
        max(evt_time) OVER history AS changed_at
    FROM topic_changes
    WINDOW history AS (PARTITION BY order_id)
    QUALIFY turn = max(turn) FILTER (op != 'D' AND user_id NOT IN ('', 'None')) OVER history
)
SELECT
    user_id, currency,
    count(*) FILTER (live) AS live_orders,
    count(*) FILTER (live AND status = 'COMPLETED') AS completed_orders,
    count(*) FILTER (NOT live) AS cancelled_orders,
    coalesce(sum(amount) FILTER (live AND isfinite(amount)), 0) AS live_amount,
    max(changed_at) AS last_change_at
FROM images
GROUP BY ALL
