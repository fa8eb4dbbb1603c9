SELECT
    sha256('example-mask-secret' || nullif(order_id, '')) AS msg_key,
    change_id,
    op,
    coalesce(msg_key, order_id) AS order_id,
    if(payload_order_id = '', '', sha256('example-mask-secret' || payload_order_id))
        AS payload_order_id,
    if(payload_user_id = '', '', sha256('example-mask-secret' || payload_user_id))
        AS payload_user_id,
    payload_status, payload_amount, payload_currency, evt_ts
FROM feed_envelopes
