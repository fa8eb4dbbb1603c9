SELECT change_id, op, order_id, amount, is_high_value, evt_ts, processed_at FROM staged_changes
