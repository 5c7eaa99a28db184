WITH delays AS (
    SELECT to_timestamp(floor(epoch_us(played_at) / 3600000000) * 3600) AS hour_start,
           epoch_us(logged_at) - epoch_us(played_at) AS micros
    FROM plays WHERE played_at IS NOT NULL
)
SELECT hour_start, count(*) AS records, count(*) FILTER (micros > 600000000) AS late_records,
       avg(micros) / 1000000 AS mean_delay, max(micros) / 1000000 AS max_delay
FROM delays
GROUP BY hour_start
