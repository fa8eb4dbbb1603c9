SELECT
    topic_partition,
    lag(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing
FROM topic_records
QUALIFY missing > 0
