WITH counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY topic_partition, floor(epoch(published_at) / 60)) AS in_minute,
        count(msg_key) OVER (PARTITION BY topic_partition, msg_key) AS with_key,
        count(DISTINCT topic_partition) OVER (PARTITION BY msg_key) AS homes
    FROM topic_records
)
SELECT
    topic_partition,
    count(*) AS records,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) / avg(count(*)) OVER () AS load_ratio,
    max(in_minute) AS peak_per_minute,
    count(DISTINCT msg_key) AS distinct_keys,
    count(DISTINCT msg_key) FILTER (homes > 1) AS shared_keys,
    first(try(decode(msg_key)) ORDER BY with_key DESC, msg_key) AS top_key,
    max(with_key) AS top_key_records
FROM counted
GROUP BY topic_partition
