SELECT
    order_id, change_id, op, op = 'D' AS is_deleted, user_id, status, amount, currency,
    evt_time, evt_seq
FROM valid_records
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY evt_time DESC NULLS LAST, evt_seq DESC, change_id DESC, arrival DESC
) = 1
