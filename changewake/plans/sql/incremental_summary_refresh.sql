SELECT
    evt_date, op,
    count(*) AS changes,
    count(*) FILTER (is_high_value) AS high_value_changes,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
FROM (
    FROM staged_changes
    UNION ALL BY NAME
    FROM warehouse ANTI JOIN staged_events USING (change_id)
)
GROUP BY ALL
