SELECT
    coalesce(day::VARCHAR, 'all') AS period_name,
    count(*) AS total,
    count(*) FILTER (NOT is_valid) AS rejected,
    100 * rejected / nullif(total, 0) AS rejected_pct,
    1000 * rejected < nullif(total, 0) AS meets_target
FROM (SELECT *, make_timestamp(epoch_us(published_at))::DATE AS day FROM records)
GROUP BY ROLLUP (day)
