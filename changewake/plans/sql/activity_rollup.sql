SELECT
    ['day_op', 'day', 'op', 'all'][grouping(evt_date, op) + 1] AS grain,
    evt_date,
    op,
    count(*) AS changes,
    count(DISTINCT order_id) AS unique_orders,
    count(*) FILTER (is_high_value) AS high_value_changes,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM warehouse
GROUP BY CUBE (evt_date, op)
