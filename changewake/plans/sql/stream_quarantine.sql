SELECT
    topic_partition, msg_offset, 'stage' AS destination,
    change_id, op, order_id, amount, is_high_value, evt_ts
FROM valid_records
UNION ALL BY NAME
SELECT
    topic_partition, msg_offset, 'quarantine' AS destination,
    CASE
        WHEN envelope IS NULL THEN 'malformed_json'
        WHEN change_id IS NULL THEN 'missing_change_id'
        WHEN order_id IS NULL THEN 'missing_order_id'
        ELSE 'invalid_op'
    END AS reason,
    hex(msg_value) AS raw_hex
FROM records
WHERE NOT is_valid
