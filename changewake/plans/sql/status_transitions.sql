SELECT
    from_status, to_status, count(*) AS moves, count(DISTINCT order_id) AS order_count,
    avg(stay_sec) AS avg_sec, quantile_cont(stay_sec, 0.5) AS median_sec
FROM status_moves
GROUP BY ALL
