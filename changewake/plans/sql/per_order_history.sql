SELECT
    change_id, order_id, row_number() OVER (PARTITION BY order_id ORDER BY turn) AS seq_no,
    op, amount, evt_time, evt_seq
FROM warehouse
