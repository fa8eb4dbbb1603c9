SELECT
    topic_partition, msg_offset, change_id, op, order_id, business_order_id AS payload_order_id,
    user_id AS payload_user_id, status AS payload_status, amount_text AS payload_amount,
    currency AS payload_currency, evt_ts
FROM records
