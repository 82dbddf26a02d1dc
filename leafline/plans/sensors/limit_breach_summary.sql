-- Per tray, hour and condition: the valid values outside the growing limits.
WITH readings AS (
    SELECT DISTINCT reading_id, tray_id, ts,
        if(isfinite(temperature) AND temperature BETWEEN -40 AND 80, temperature, NULL)
            AS temperature,
        if(isfinite(humidity) AND humidity BETWEEN 0 AND 100, humidity, NULL) AS humidity,
        if(isfinite(ph) AND ph BETWEEN 0 AND 14, ph, NULL) AS ph,
        if(isfinite(n) AND n BETWEEN 0 AND 1999, n, NULL) AS n,
        if(isfinite(p) AND p BETWEEN 0 AND 1999, p, NULL) AS p,
        if(isfinite(k) AND k BETWEEN 0 AND 1999, k, NULL) AS k
    FROM sensor_readings
),
valid_values AS (
    UNPIVOT readings ON temperature, humidity, ph, n, p, k INTO NAME variable VALUE measured
),
limits (variable, lo, hi) AS (
    VALUES ('temperature', 18::DOUBLE, 35::DOUBLE),
           ('humidity', 40::DOUBLE, 90::DOUBLE),
           ('ph', 5.5::DOUBLE, 7.5::DOUBLE),
           ('n', 20::DOUBLE, 180::DOUBLE),
           ('p', 10::DOUBLE, 120::DOUBLE),
           ('k', 20::DOUBLE, 180::DOUBLE)
)
SELECT tray_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, variable, lo, hi,
    count(*) AS n_values,
    count(*) FILTER (measured < lo) AS n_below,
    count(*) FILTER (measured > hi) AS n_above,
    min(measured) AS min_value,
    max(measured) AS max_value
FROM valid_values JOIN limits USING (variable)
GROUP BY ALL
