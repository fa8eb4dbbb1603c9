WITH aged AS (
    SELECT
        *,
        min(epoch_us(evt_time)) FILTER (op = 'I') OVER (PARTITION BY order_id) AS born,
        (epoch_us(evt_time) - born) / 1e6 AS age_sec
    FROM topic_changes
),
outcomes AS (
    SELECT
        make_timestamp(born)::DATE AS created_date,
        min(age_sec) FILTER (op != 'D' AND status = 'COMPLETED') AS completion_sec,
        bool_or(op = 'D') AS was_cancelled
    FROM aged
    WHERE age_sec BETWEEN 0 AND 72 * 3600
    GROUP BY order_id, born
)
SELECT
    created_date,
    count(*) AS created,
    count(completion_sec) AS completed,
    count(*) FILTER (was_cancelled) AS cancelled,
    count(*) FILTER (completion_sec IS NULL AND NOT was_cancelled) AS undecided,
    quantile_cont(completion_sec, 0.5) AS median_completion_sec
FROM outcomes
GROUP BY ALL
