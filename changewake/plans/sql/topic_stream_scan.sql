SELECT
    topic_partition, msg_offset, try(decode(msg_key)) AS key_text,
    octet_length(msg_value) AS value_bytes, published_at
FROM topic_records
