CASE
    WHEN regexp_full_match(evt_ts, 'Timestamp\(\d{1,10}, \d{1,10}\)')
    THEN make_timestamptz(regexp_extract(evt_ts, '\d+')::BIGINT * 1000000)
    WHEN evt_ts NOT LIKE '0000%' AND regexp_full_match(
        evt_ts,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?'
            || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
    )
    THEN try_cast(CASE
        WHEN length(evt_ts) = 10 THEN evt_ts || ' 00:00:00Z'
        WHEN regexp_matches(evt_ts[11:], '[Z+-]') THEN evt_ts
        ELSE evt_ts || 'Z' END AS TIMESTAMPTZ)
END AS evt_time,
coalesce(
    try_cast(regexp_extract(evt_ts, '^Timestamp\(\d{1,10}, (\d{1,10})\)$', 1) AS BIGINT), 0
) AS evt_seq,
make_timestamp(epoch_us(evt_time))::DATE AS evt_date
