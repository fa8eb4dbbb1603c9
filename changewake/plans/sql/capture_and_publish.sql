SELECT nullif(order_id, '') AS msg_key, change_id, op, order_id, COLUMNS('^payload_'), evt_ts
FROM feed_envelopes
