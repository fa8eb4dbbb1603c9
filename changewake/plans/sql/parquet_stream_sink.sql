SELECT
    change_id, op, order_id, amount, is_high_value, evt_ts,
    business_order_id, user_id, status, currency
FROM valid_records
