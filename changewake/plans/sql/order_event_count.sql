SELECT '659200807c41d9e2ff000001' AS order_id, count(*) AS event_count
FROM warehouse
WHERE warehouse.order_id = '659200807c41d9e2ff000001'
