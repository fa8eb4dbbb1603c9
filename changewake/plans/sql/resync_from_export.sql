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
),
corrections AS (
    SELECT
        coalesce(doc_id, replica.order_id) AS key,
        CASE
            WHEN op IS NULL OR op = 'D' THEN if(doc_id IS NULL, NULL, 'I')
            WHEN doc_id IS NULL THEN 'D'
            WHEN order_documents.amount IS DISTINCT FROM replica.amount THEN 'R'
        END AS fix,
        if(fix = 'D', 0, order_documents.amount) AS fixed_amount
    FROM order_documents FULL JOIN replica ON doc_id = replica.order_id
    WHERE fix IS NOT NULL
),
later AS (
    FROM combined
    WHERE evt_time >= TIMESTAMPTZ '2024-03-06 00:00:00Z'
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY evt_time DESC, evt_seq DESC, change_id DESC
    ) = 1
)
SELECT
    key AS order_id, '~resync/2024-03-06T00:00:00+00:00/' || key AS change_id, fix AS op,
    fixed_amount AS amount, coalesce(fixed_amount >= 1000, false) AS is_high_value,
    TIMESTAMPTZ '2024-03-05 23:59:59.999999Z' AS evt_time,
    coalesce(later.op, fix) AS current_op,
    if(later.op IS NULL, fixed_amount, later.amount) AS current_amount
FROM corrections LEFT JOIN later ON key = later.order_id
