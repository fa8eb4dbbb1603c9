WITH commits AS (
    SELECT consumer_group, topic_partition, committed_at, max(next_offset) AS next_offset
    FROM consumer_offsets
    GROUP BY ALL
)
SELECT
    commits.*,
    max(msg_offset) + 1 AS end_offset,
    if(end_offset < next_offset, 0, end_offset - next_offset) AS lag_offsets
FROM commits
LEFT JOIN topic_records
    ON topic_records.topic_partition = commits.topic_partition AND published_at <= committed_at
GROUP BY consumer_group, commits.topic_partition, committed_at, next_offset
