SELECT
    topic_partition, msg_offset, try(decode(msg_key)) AS key_text, published_at,
    octet_length(msg_value) AS value_bytes, count(*) OVER same_key - 1 AS superseded
FROM topic_records
WHERE msg_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic_partition, msg_key)
QUALIFY msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL
