WITH boundaries AS (
    FROM topic_changes
    WHERE evt_time IS NOT NULL AND (op = 'D' OR has_payload)
    WINDOW history AS (PARTITION BY order_id ORDER BY turn)
    QUALIFY op = 'D' OR lag(op, 1, 'D') OVER history = 'D'
        OR status IS DISTINCT FROM lag(status) OVER history
        OR amount IS DISTINCT FROM lag(amount) OVER history
        OR currency IS DISTINCT FROM lag(currency) OVER history
)
SELECT
    order_id, count(*) FILTER (op != 'D') OVER history AS version_no,
    change_id, status, amount, currency,
    evt_time AS valid_from, lead(evt_time) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM boundaries
WINDOW history AS (PARTITION BY order_id ORDER BY turn)
QUALIFY op != 'D'
