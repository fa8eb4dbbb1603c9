SELECT order_id, evt_time, if(evt_time IS NULL, NULL, evt_seq) AS evt_seq
FROM warehouse
QUALIFY turn = max(turn) OVER (PARTITION BY order_id)
