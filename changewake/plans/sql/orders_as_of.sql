SELECT as_of, order_id, change_id, op, amount, evt_time
FROM warehouse
JOIN (VALUES (TIMESTAMPTZ '2024-01-15 00:00:00Z'), (TIMESTAMPTZ '2024-02-01 00:00:00Z'))
    AS moments (as_of) ON evt_time < as_of
QUALIFY turn = max(turn) OVER (PARTITION BY as_of, order_id) AND op != 'D'
