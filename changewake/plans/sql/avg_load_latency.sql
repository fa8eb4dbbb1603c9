SELECT round(avg(epoch_us(loaded_at) - epoch_us(evt_time)) / 1e4) / 100 AS avg_latency_sec
FROM warehouse
