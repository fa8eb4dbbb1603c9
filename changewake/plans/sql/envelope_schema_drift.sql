WITH objects AS (
    SELECT 'envelope' AS field_scope, envelope AS body, published_at FROM opened_records
    UNION ALL
    SELECT 'payload', envelope -> '$.payload', published_at FROM opened_records WHERE has_payload
),
fields AS (
    SELECT
        field_scope,
        member.key AS field_name,
        CASE
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(member.type)
            ELSE 'number'
        END AS json_type,
        published_at
    FROM objects, json_each(body) AS member
)
SELECT
    field_scope, field_name, json_type,
    count(*) AS records, min(published_at) AS first_seen, max(published_at) AS last_seen,
    CASE
        WHEN field_scope = 'payload' THEN json_type = 'string'
            AND field_name IN ('order_id', 'user_id', 'status', 'amount', 'currency')
        WHEN field_name = 'payload' THEN json_type = 'object'
        ELSE json_type = 'string' AND field_name IN ('change_id', 'op', 'order_id', 'evt_ts')
    END AS expected
FROM fields
GROUP BY field_scope, field_name, json_type
