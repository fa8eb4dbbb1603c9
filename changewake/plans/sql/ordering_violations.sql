SELECT
    change_id, order_id, topic_partition, msg_offset, evt_time,
    (epoch_us(max(evt_time) OVER so_far) - epoch_us(evt_time)) / 1e6 AS behind_sec
FROM (FROM valid_records QUALIFY arrival = min(arrival) OVER (PARTITION BY change_id))
WHERE evt_time IS NOT NULL
WINDOW so_far AS (PARTITION BY order_id ORDER BY arrival)
QUALIFY max((evt_time, evt_seq)) OVER so_far > (evt_time, evt_seq)
