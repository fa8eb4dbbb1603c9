SELECT
    change_id, op, order_id, amount, is_high_value, evt_ts, count(*) OVER copies AS staged_copies
FROM valid_records
WINDOW copies AS (PARTITION BY change_id)
QUALIFY arrival = max(arrival) OVER copies
