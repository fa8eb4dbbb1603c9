SELECT
    topic_partition, msg_offset, published_at,
    CASE
        WHEN envelope IS NULL THEN 'malformed_json'
        WHEN change_id IS NULL THEN 'missing_change_id'
        WHEN order_id IS NULL THEN 'missing_order_id'
        ELSE 'invalid_op'
    END AS reason,
    try(decode(msg_value)) AS raw_text
FROM records
WHERE NOT is_valid
