SELECT
    count(*) AS total_events,
    count(DISTINCT order_id) AS unique_orders,
    coalesce(sum(amount), 0) AS total_amount
FROM warehouse
