WITH deciding AS (
    SELECT order_id AS doc_id, full_document AS doc, doc['amount'] AS amount_text, change_id, op
    FROM feed_changes
    WHERE evt_time >= TIMESTAMPTZ '2024-03-06 00:00:00Z' AND (op = 'D' OR full_document IS NOT NULL)
    QUALIFY turn = max(turn) OVER (PARTITION BY order_id)
)
SELECT doc_id, order_id, user_id, status, amount, currency, NULL AS change_id
FROM order_documents ANTI JOIN deciding USING (doc_id)
UNION ALL
SELECT doc_id, doc['order_id'], doc['user_id'], doc['status'], amount, doc['currency'], change_id
FROM (SELECT *, $amount FROM deciding WHERE op != 'D')
