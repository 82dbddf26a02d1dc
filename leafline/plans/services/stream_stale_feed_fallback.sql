-- Per tray and 30-second window, the newest reading of the ten minutes before the window's end.
WITH served AS (
    SELECT *, (floor(epoch_us(ts) / 30e6)::BIGINT + unnest(range(22))) * 30 AS start_second
    FROM sensor_readings
)
SELECT tray_id, to_timestamp(start_second) AS window_start, reading_id,
    ((start_second + 30) * 1000000 - epoch_us(ts)) / 1e6 AS age_seconds,
    age_seconds > 60 AS stale,
    temperature, humidity, ph, n, p, k
FROM served
WHERE age_seconds <= 600
QUALIFY row_number() OVER (PARTITION BY tray_id, start_second ORDER BY ts DESC, reading_id DESC) = 1
