WITH changes AS (
    SELECT *, unnest(update_description) FROM feed_changes WHERE evt_time IS NOT NULL
),
writes AS (
    SELECT
        *,
        CASE
            WHEN op = 'D' THEN [NULL]
            WHEN op IN ('I', 'R') THEN [full_document[field]]
            WHEN list_contains(removed_fields, field) THEN [NULL]
            WHEN map_contains(updated_fields, field) THEN [updated_fields[field]]
        END AS written
    FROM (SELECT *, unnest(['status', 'amount', 'currency']) AS field FROM changes)
),
images AS (
    SELECT
        change_id, order_id, op, field,
        (last(written IGNORE NULLS) OVER (PARTITION BY order_id, field ORDER BY turn))[1] AS text
    FROM writes
),
contradicted AS (
    SELECT change_id
    FROM (SELECT *, unnest(map_keys(updated_fields)) AS field FROM changes WHERE op = 'U')
    WHERE map_contains(full_document, field) IS NOT TRUE
        OR full_document[field] IS DISTINCT FROM updated_fields[field]
)
SELECT
    change_id, order_id, op,
    max(text) FILTER (field = 'status') AS status,
    max(text) FILTER (field = 'amount') AS amount_text,
    max(text) FILTER (field = 'currency') AS currency,
    change_id IN (FROM contradicted) AS lookup_differs
FROM images
GROUP BY change_id, order_id, op
