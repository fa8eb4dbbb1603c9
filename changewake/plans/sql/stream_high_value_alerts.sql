WITH priced AS (
    SELECT *, dense_rank() OVER (ORDER BY evt_time, evt_seq, change_id) AS turn
    FROM valid_records
    WHERE evt_time IS NOT NULL AND (op = 'D' OR amount IS NOT NULL)
),
accepted AS (
    SELECT *, op != 'D' AND is_high_value AS high
    FROM priced
    QUALIFY turn > coalesce(max(turn) OVER (
        PARTITION BY order_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)
)
SELECT
    topic_partition, msg_offset, order_id, change_id, evt_time, amount,
    lag(if(op = 'D', NULL, amount)) OVER history AS previous_amount
FROM accepted
WINDOW history AS (PARTITION BY order_id ORDER BY arrival)
QUALIFY high AND NOT lag(high, 1, false) OVER history
