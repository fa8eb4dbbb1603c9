SELECT order_id, amount, op, evt_ts FROM warehouse WHERE is_high_value
