WITH deciding AS (
    FROM keyed_feed
    WHERE op = 'D' OR full_document IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY evt_time DESC NULLS LAST, evt_seq DESC, change_id DESC, captured_at DESC
    ) = 1
)
SELECT
    payload_currency AS currency, payload_status AS status, count(*) AS live_orders,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS live_amount
FROM deciding
WHERE op != 'D'
GROUP BY ALL
