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
)
SELECT change_id, evt_time, min(day) AS batch_day
FROM batched JOIN watermarks USING (day)
WHERE epoch_us(evt_time) > watermark
GROUP BY ALL
