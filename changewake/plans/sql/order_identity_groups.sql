WITH RECURSIVE names AS MATERIALIZED (
    SELECT DISTINCT order_id, nullif(nullif(business_order_id, ''), 'None') AS business_id
    FROM topic_changes
    WHERE order_id NOT IN ('', 'None')
),
reach (order_id, reached) AS (
    SELECT order_id, order_id FROM names
    UNION
    SELECT reach.order_id, there.order_id
    FROM reach
    JOIN names AS here ON here.order_id = reached
    JOIN names AS there ON there.business_id = here.business_id
)
SELECT DISTINCT
    order_id, group_id,
    count(DISTINCT order_id) OVER members AS group_keys,
    count(DISTINCT business_id) OVER members AS group_business_ids
FROM names JOIN (SELECT order_id, min(reached) AS group_id FROM reach GROUP BY ALL) USING (order_id)
WINDOW members AS (PARTITION BY group_id)
