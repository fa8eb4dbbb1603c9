SELECT
    change_id, CASE WHEN age <= 7 THEN 'hot' WHEN age <= 30 THEN 'warm' ELSE 'cold' END AS tier,
    evt_date, op, order_id, amount
FROM (
    SELECT *, DATE '2024-02-12' - coalesce(evt_date, make_timestamp(epoch_us(loaded_at))::DATE) AS age
    FROM warehouse
)
