SELECT change_id, order_id, op, amount, processed_at
FROM warehouse
WHERE evt_time IS NOT NULL
QUALIFY (evt_time, evt_seq) = max((evt_time, evt_seq)) OVER (PARTITION BY order_id)
