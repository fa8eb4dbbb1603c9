SELECT
    resume_token, payload_order_id AS order_id, payload_user_id AS user_id, payload_status AS status,
    payload_amount AS amount, payload_currency AS currency
FROM feed_envelopes
