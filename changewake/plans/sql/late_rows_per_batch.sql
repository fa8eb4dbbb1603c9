WITH batched AS (
    SELECT *, make_timestamp(epoch_us(processed_at))::DATE AS day FROM staged
),
watermarks AS (
    SELECT
        day,
        greatest(0, max(max(epoch_us(evt_time))) OVER earlier // 1000 * 1000 - 600000000) AS watermark
    FROM batched
    GROUP BY day
    WINDOW earlier AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
judged AS (
    SELECT
        *,
        epoch_us(evt_time) <= watermark AS is_late,
        row_number() OVER (PARTITION BY change_id, evt_time ORDER BY day) = 1 AS is_first
    FROM batched JOIN watermarks USING (day)
)
SELECT
    day AS batch_day,
    make_timestamptz(watermark) AS watermark,
    count(*) AS input_rows,
    count(*) FILTER (evt_time IS NULL) AS untimed_rows,
    count(*) FILTER (is_late) AS late_rows,
    count(*) FILTER (NOT is_late AND is_first) AS kept_rows,
    count(*) FILTER (NOT is_late AND NOT is_first) AS repeated_rows
FROM judged
GROUP BY ALL
