SELECT change_id, op, order_id, amount, is_high_value, evt_ts, evt_time, evt_seq FROM feed_changes
