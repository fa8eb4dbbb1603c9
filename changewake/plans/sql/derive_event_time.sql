SELECT change_id, evt_ts, evt_time, evt_seq, evt_date FROM warehouse
