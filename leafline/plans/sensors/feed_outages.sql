-- Neighbouring signs of life of a tray's feed that are over 90 seconds apart.
WITH alive AS (
    SELECT tray_id, 'sensor' AS feed, ts FROM sensor_readings
    UNION
    SELECT tray_id, 'camera', ts FROM vision_results
    WHERE len(probs) = 7 AND len([x FOR x IN probs IF isfinite(x)]) = 7
),
gaps AS (
    SELECT tray_id, feed,
        lag(ts) OVER (PARTITION BY tray_id, feed ORDER BY ts) AS silent_from,
        ts AS silent_until
    FROM alive
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM gaps
WHERE silent_seconds > 90
