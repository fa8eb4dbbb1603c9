WITH sightings AS (
    SELECT 1 AS place, if(document_key IS NULL, NULL, resume_token) AS change_id, captured_at AS clock
    FROM change_feed
    UNION ALL SELECT 2, if(is_valid, change_id, NULL), published_at FROM records
    UNION ALL SELECT 3, change_id, processed_at FROM staged_events
    UNION ALL SELECT 4, change_id, loaded_at FROM orders_analytics
),
periods AS (SELECT place, min(clock) AS earliest, max(clock) AS latest FROM sightings GROUP BY ALL),
ids AS (
    SELECT place, change_id, min(clock) AS first_seen, count(*) AS deliveries
    FROM sightings
    WHERE change_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    ['feed_to_topic', 'topic_to_stage', 'stage_to_warehouse'][sent.place] AS hop,
    change_id, first_seen, deliveries
FROM ids AS sent
JOIN periods ON periods.place = sent.place + 1
ANTI JOIN ids AS got ON got.place = sent.place + 1 AND got.change_id = sent.change_id
WHERE first_seen BETWEEN earliest AND latest - INTERVAL 1 HOUR
