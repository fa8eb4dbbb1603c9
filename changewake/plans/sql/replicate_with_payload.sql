SELECT
    change_id, op,
    if(order_id = '', '', sha256('example-mask-secret' || order_id)) AS order_id,
    amount, is_high_value, evt_ts,
    if(payload_order_id = '', '', sha256('example-mask-secret' || payload_order_id))
        AS business_order_id,
    if(payload_user_id = '', '', sha256('example-mask-secret' || payload_user_id)) AS user_id,
    payload_status AS status, payload_currency AS currency
FROM feed_changes
