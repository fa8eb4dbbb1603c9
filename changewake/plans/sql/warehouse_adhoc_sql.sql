SELECT order_id, count(*) AS changes, max(amount) AS peak_amount, max(loaded_at) AS last_loaded_at
FROM orders_analytics
WHERE order_id IN (SELECT order_id FROM orders_analytics WHERE is_high_value)
    AND order_id IN (SELECT order_id FROM orders_analytics WHERE op = 'D')
GROUP BY order_id
