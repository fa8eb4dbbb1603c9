WITH checks AS (
    SELECT
        make_timestamp(epoch_us(processed_at))::DATE AS processed_date,
        change_id IN ('', 'None') OR order_id IN ('', 'None') AS blank_id,
        amount IS NULL AS missing_amount,
        NOT isfinite(amount) AS non_finite_amount,
        amount < 0 AS negative_amount,
        is_high_value != coalesce(amount >= 1000 OR isnan(amount), false) AS wrong_flag,
        evt_time IS NULL AS untimed,
        evt_time > processed_at AS future_event,
        count(*) OVER (PARTITION BY change_id) > 1 AS repeated_change_id
    FROM staged
)
SELECT
    processed_date, check_name, count(*) AS checked, count(*) FILTER (fails) AS failed,
    failed = 0 AS passed
FROM checks UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE (processed_date))))
GROUP BY processed_date, check_name
