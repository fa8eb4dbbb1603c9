SELECT
    change_id, op, order_id, amount, is_high_value, evt_ts,
    business_order_id, user_id, status, currency
FROM topic_changes
UNION ALL BY NAME
SELECT change_id, op, order_id, amount, is_high_value, evt_ts
FROM orders_analytics ANTI JOIN topic_changes USING (change_id)
