SELECT
    change_id, op, staged.order_id, staged.amount, evt_ts, doc_id IS NOT NULL AS has_document,
    order_documents.order_id AS business_order_id, user_id, currency
FROM staged LEFT JOIN order_documents ON staged.order_id = doc_id
