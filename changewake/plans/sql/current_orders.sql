SELECT order_id, change_id, op, amount, is_high_value, evt_time, evt_seq
FROM warehouse
QUALIFY turn = max(turn) OVER (PARTITION BY order_id) AND op != 'D'
