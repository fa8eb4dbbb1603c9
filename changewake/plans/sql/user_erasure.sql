WITH all_rows AS (
    SELECT 'order_documents' AS table_name, user_id, doc_id AS key, NULL AS other_key
    FROM order_documents
    UNION ALL SELECT 'change_feed', full_document['user_id'], order_id, NULL FROM feed_envelopes
    UNION ALL SELECT 'topic_records', user_id, order_id, try(decode(msg_key)) FROM opened_records
    UNION ALL SELECT 'staged_events', NULL, order_id, NULL FROM staged_events
    UNION ALL SELECT 'orders_analytics', NULL, order_id, NULL FROM orders_analytics
),
named AS (SELECT *, user_id = 'b84e27d3-0c6f-4a95-8e72-19d5f3a6c0b7' AS names_user FROM all_rows),
due AS (
    FROM (SELECT unnest([key, other_key]) AS due_key FROM named WHERE names_user)
    WHERE due_key NOT IN ('', 'None')
),
judged AS (
    SELECT
        table_name,
        coalesce(names_user OR key IN (FROM due) OR other_key IN (FROM due), false) AS erased
    FROM named
)
SELECT
    table_name, count(*) FILTER (erased) AS erased_rows, count(*) FILTER (NOT erased) AS kept_rows
FROM unnest([
    'order_documents', 'change_feed', 'topic_records', 'staged_events', 'orders_analytics'
]) AS names(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
