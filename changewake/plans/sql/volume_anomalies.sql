WITH loads AS (SELECT floor(epoch(loaded_at) / 3600)::BIGINT AS hour_no FROM orders_analytics),
hours AS (
    SELECT
        hour_no, count(loads.hour_no) AS changes,
        (hour_no % 24, isodow(make_timestamp(hour_no * 3600000000)) > 5) AS peers
    FROM (SELECT unnest(generate_series(min(hour_no), max(hour_no))) AS hour_no FROM loads)
    LEFT JOIN loads USING (hour_no)
    GROUP BY hour_no
)
SELECT
    make_timestamptz(hour_no * 3600000000) AS hour_start, changes, baseline,
    (changes - baseline)
        / greatest(1, 1.4826 * median(abs(changes - baseline)) OVER (PARTITION BY peers)) AS score,
    abs(score) > 3.5 AS is_anomaly
FROM (SELECT *, median(changes::DOUBLE) OVER (PARTITION BY peers) AS baseline FROM hours)
