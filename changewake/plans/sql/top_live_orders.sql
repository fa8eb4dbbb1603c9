SELECT
    currency, row_number() OVER (PARTITION BY currency ORDER BY amount DESC, order_id) AS rank_no,
    order_id, change_id, user_id, status, amount
FROM (FROM topic_changes QUALIFY turn = max(turn) OVER (PARTITION BY order_id))
WHERE op != 'D' AND isfinite(amount) AND amount >= 1000
QUALIFY rank_no <= 100
