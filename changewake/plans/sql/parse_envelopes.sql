SELECT
    topic_partition, msg_offset, envelope IS NOT NULL AS has_envelope, change_id,
    CASE WHEN has_payload THEN len(json_keys(envelope, '$.payload')) END AS payload_entries
FROM opened_records
