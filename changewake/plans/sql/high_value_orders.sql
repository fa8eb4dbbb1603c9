SELECT order_id, amount, op, evt_ts
FROM warehouse
WHERE is_high_value
ORDER BY evt_time DESC NULLS LAST, evt_seq DESC, change_id
