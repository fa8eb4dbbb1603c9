WITH deletes AS (
    SELECT
        *,
        max(turn) FILTER (op != 'D') OVER history AS prior_turn,
        max(turn) FILTER (op = 'I') OVER history AS insert_turn,
        max(turn) FILTER (op != 'D') OVER (PARTITION BY order_id) AS last_live_turn
    FROM warehouse
    WINDOW history AS (PARTITION BY order_id ORDER BY turn)
    QUALIFY op = 'D'
)
SELECT
    deletes.change_id, deletes.order_id, deletes.evt_time AS deleted_at,
    earlier.change_id AS prior_change_id, earlier.amount AS prior_amount,
    (epoch_us(deletes.evt_time) - epoch_us(inserted.evt_time)) / 1e6 AS lifetime_sec,
    coalesce(last_live_turn > deletes.turn, false) AS revived
FROM deletes
LEFT JOIN warehouse AS earlier ON earlier.turn = prior_turn
LEFT JOIN warehouse AS inserted ON inserted.turn = insert_turn
