WITH behind AS (
    SELECT order_id, (epoch_us(max(evt_time) OVER earlier) - epoch_us(evt_time)) / 1e6 AS lateness
    FROM staged
    WHERE evt_time IS NOT NULL
    WINDOW earlier AS (
        ORDER BY epoch_us(processed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    delay_sec,
    (SELECT count(*) FROM behind) AS timed_rows,
    count(order_id) AS late_rows,
    count(DISTINCT order_id) AS late_orders,
    100 * count(order_id) / (SELECT nullif(count(*), 0) FROM behind) AS late_pct
FROM unnest([5, 60, 600, 3600, 86400]::BIGINT[]) AS delays (delay_sec)
LEFT JOIN behind ON lateness >= delay_sec
GROUP BY delay_sec
