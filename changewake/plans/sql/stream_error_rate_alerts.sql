SELECT
    time_bucket(INTERVAL 15 MINUTE, published_at) - to_minutes(back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS total,
    count(*) FILTER (NOT is_valid) AS rejected,
    100 * rejected / total AS rejected_pct
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM records)
GROUP BY window_start
HAVING 1000 * rejected >= total
