-- Tables that the other statements share. Those that a statement does not use are not computed.
WITH
-- The leading JSON object is cut out by a pattern that follows four levels of nesting.
leading_objects AS (
    SELECT *, regexp_extract(
        try(decode(msg_value)),
        '(?s)^\s*' || repeat('\{(?:[^{}"]|"(?:[^"\\]|\\.)*"|', 4) || repeat(')*\}', 4)
    ) AS candidate
    FROM topic_records
),
envelopes AS (
    SELECT
        * EXCLUDE (candidate),
        CASE WHEN json_valid(candidate) THEN candidate END AS envelope
    FROM leading_objects
),
opened_records AS (
    SELECT
        *,
        envelope ->> '$.change_id' AS change_id,
        envelope ->> '$.op' AS op,
        envelope ->> '$.order_id' AS order_id,
        envelope ->> '$.evt_ts' AS evt_ts,
        coalesce(json_type(envelope, '$.payload') = 'OBJECT', false) AS has_payload,
        envelope ->> '$.payload.order_id' AS business_order_id,
        envelope ->> '$.payload.user_id' AS user_id,
        envelope ->> '$.payload.status' AS status,
        envelope ->> '$.payload.amount' AS amount_text,
        envelope ->> '$.payload.currency' AS currency
    FROM envelopes
),
records AS (
    SELECT
        *,
        coalesce(change_id IS NOT NULL AND order_id IS NOT NULL AND op IN ('I', 'U', 'R', 'D'), false)
            AS is_valid,
        row_number() OVER (ORDER BY published_at, topic_partition, msg_offset) AS arrival,
        $amount,
        $event_time
    FROM opened_records
),
valid_records AS (SELECT * FROM records WHERE is_valid),
-- In the tables of changes, "turn" numbers the rows in the order in which they happened.
topic_changes AS (
    SELECT *, row_number() OVER (ORDER BY evt_time NULLS FIRST, evt_seq, change_id) AS turn
    FROM (FROM valid_records QUALIFY arrival = max(arrival) OVER (PARTITION BY change_id))
),
feed_envelopes AS (
    SELECT
        *,
        resume_token AS change_id,
        CASE operation_type WHEN 'insert' THEN 'I' WHEN 'replace' THEN 'R' WHEN 'delete' THEN 'D'
            ELSE 'U' END AS op,
        CASE WHEN try(json_type(document_key, '$."$oid"')) = 'VARCHAR'
            THEN document_key ->> '$."$oid"' ELSE document_key END AS order_id,
        if(map_contains(full_document, 'order_id'), full_document['order_id'], '') AS payload_order_id,
        if(map_contains(full_document, 'user_id'), full_document['user_id'], '') AS payload_user_id,
        if(map_contains(full_document, 'status'), full_document['status'], '') AS payload_status,
        if(map_contains(full_document, 'amount'), full_document['amount'], '0') AS payload_amount,
        if(map_contains(full_document, 'currency'), full_document['currency'], 'USD')
            AS payload_currency,
        payload_amount AS amount_text,
        'Timestamp(' || cluster_time.t || ', ' || cluster_time.i || ')' AS evt_ts
    FROM change_feed
),
keyed_feed AS (SELECT *, $amount, $event_time FROM feed_envelopes WHERE document_key IS NOT NULL),
feed_changes AS (
    SELECT *, row_number() OVER (ORDER BY evt_time NULLS FIRST, evt_seq, change_id) AS turn
    FROM (SELECT DISTINCT ON (change_id) * FROM keyed_feed ORDER BY captured_at DESC)
),
staged AS (SELECT *, $event_time FROM staged_events),
staged_changes AS (
    FROM staged
    QUALIFY row_number() OVER (
        PARTITION BY change_id
        ORDER BY processed_at DESC, evt_ts DESC NULLS LAST, op DESC, order_id DESC,
            amount DESC NULLS LAST, is_high_value DESC
    ) = 1
),
warehouse AS (
    SELECT *, row_number() OVER (ORDER BY evt_time NULLS FIRST, evt_seq, change_id) AS turn
    FROM (SELECT *, $event_time FROM orders_analytics)
),
status_stays AS (
    SELECT order_id, turn, evt_time, if(op = 'D', '(deleted)', status) AS state
    FROM topic_changes
    WHERE evt_time IS NOT NULL AND state NOT IN ('', 'None')
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY turn)
),
status_moves AS (
    SELECT
        order_id,
        state AS from_status,
        lead(state) OVER history AS to_status,
        (epoch_us(lead(evt_time) OVER history) - epoch_us(evt_time)) / 1e6 AS stay_sec
    FROM status_stays
    WINDOW history AS (PARTITION BY order_id ORDER BY turn)
    QUALIFY to_status IS NOT NULL
)
