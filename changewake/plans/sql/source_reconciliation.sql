WITH combined AS (
    FROM (
        SELECT 1 AS preference, change_id, order_id, op, amount, evt_time, evt_seq FROM topic_changes
        UNION ALL SELECT 2, change_id, order_id, op, amount, evt_time, evt_seq FROM staged_changes
        UNION ALL SELECT 3, change_id, order_id, op, amount, evt_time, evt_seq FROM warehouse
    )
    QUALIFY preference = min(preference) OVER (PARTITION BY change_id)
),
replica AS (
    FROM combined
    WHERE evt_time < TIMESTAMPTZ '2024-03-06 00:00:00Z'
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY evt_time DESC, evt_seq DESC, change_id DESC
    ) = 1
)
SELECT
    coalesce(doc_id, replica.order_id) AS order_id,
    CASE
        WHEN op IS NULL OR op = 'D' THEN if(doc_id IS NULL, NULL, 'missing_in_replica')
        WHEN doc_id IS NULL THEN 'missing_in_source'
        WHEN order_documents.amount IS DISTINCT FROM replica.amount THEN 'amount_differs'
    END AS problem,
    order_documents.amount AS source_amount, replica.amount AS replica_amount, change_id
FROM order_documents FULL JOIN replica ON doc_id = replica.order_id
WHERE problem IS NOT NULL
