WITH states AS (
    SELECT day, op != 'D' AS live, amount, is_high_value
    FROM warehouse JOIN (SELECT DISTINCT evt_date AS day FROM warehouse) ON evt_date <= day
    QUALIFY turn = max(turn) OVER (PARTITION BY day, order_id)
)
SELECT
    day AS evt_date,
    count(*) FILTER (live) AS live_orders,
    count(*) FILTER (live AND is_high_value) AS high_value_orders,
    coalesce(sum(amount) FILTER (live AND isfinite(amount)), 0) AS live_amount
FROM states
GROUP BY day
