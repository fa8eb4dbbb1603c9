SELECT
    count(*) FILTER (op = 'I') AS inserts,
    count(*) FILTER (op = 'U') AS updates,
    count(*) FILTER (op = 'R') AS replaces,
    count(*) FILTER (op = 'D') AS deletes,
    count(*) FILTER (is_high_value) AS high_value_rows,
    least(10, count(evt_time) FILTER (recency = 1)) AS latest_state_rows,
    round(avg(epoch_us(loaded_at) - epoch_us(evt_time)) / 1e4) / 100 AS avg_latency_sec,
    count(*) AS total_events,
    count(DISTINCT order_id) AS unique_orders,
    coalesce(sum(amount), 0) AS total_amount
FROM (
    SELECT *, rank() OVER (PARTITION BY order_id ORDER BY evt_time DESC, evt_seq DESC) AS recency
    FROM warehouse
)
