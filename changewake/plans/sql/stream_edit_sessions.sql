WITH paced AS (
    SELECT
        *,
        epoch_us(evt_time) - lag(epoch_us(evt_time)) OVER (PARTITION BY order_id ORDER BY evt_time)
            AS pause
    FROM staged
    WHERE evt_time IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > 1800000000) OVER (PARTITION BY order_id ORDER BY evt_time) AS burst
    FROM paced
)
SELECT
    order_id, min(evt_time) AS first_change_at, max(evt_time) AS last_change_at,
    count(DISTINCT change_id) AS changes, bool_or(op = 'D') AS has_delete
FROM numbered
GROUP BY order_id, burst
