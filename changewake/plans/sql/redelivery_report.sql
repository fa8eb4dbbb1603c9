SELECT
    change_id,
    count(*) AS deliveries,
    count(DISTINCT (op, order_id, evt_ts, status, amount)) AS variants,
    min(published_at) AS first_published_at,
    max(published_at) AS last_published_at
FROM valid_records
GROUP BY change_id
HAVING deliveries > 1
