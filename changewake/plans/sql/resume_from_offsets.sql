WITH positions AS (
    SELECT DISTINCT ON (topic_partition) topic_partition, next_offset
    FROM consumer_offsets
    WHERE consumer_group = 'etl'
    ORDER BY committed_at DESC, next_offset DESC
)
SELECT topic_partition, msg_offset, change_id, op, order_id, amount, is_high_value, evt_ts
FROM valid_records LEFT JOIN positions USING (topic_partition)
WHERE next_offset IS NULL OR msg_offset >= next_offset
