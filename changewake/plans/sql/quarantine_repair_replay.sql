WITH repaired AS (
    SELECT * REPLACE (
        coalesce(order_id, nullif(try(decode(msg_key)), '')) AS order_id,
        upper(trim(op, ' ')[1]) AS op
    )
    FROM records
    WHERE NOT is_valid AND strlen(op) = length(op)
        AND lower(trim(op, ' ')) IN ('i', 'u', 'r', 'd', 'insert', 'update', 'replace', 'delete')
)
SELECT change_id, topic_partition, msg_offset, op, order_id, amount, is_high_value, evt_ts
FROM repaired ANTI JOIN valid_records USING (change_id)
WHERE change_id IS NOT NULL AND order_id IS NOT NULL
QUALIFY arrival = max(arrival) OVER (PARTITION BY change_id)
