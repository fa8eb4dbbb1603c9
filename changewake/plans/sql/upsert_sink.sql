SELECT change_id, op, order_id, amount, is_high_value, evt_ts, processed_at FROM staged_changes
UNION ALL
SELECT change_id, op, order_id, amount, is_high_value, evt_ts, processed_at
FROM orders_analytics ANTI JOIN staged_events USING (change_id)
