-- How far valid values were from the set-points of the crop selected at their time.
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
),
medians AS (
    SELECT label AS crop, variable,
        count(*) FILTER (isfinite(sampled)) AS n_values,
        median(sampled) FILTER (isfinite(sampled)) AS typical
    FROM crop_samples
    UNPIVOT INCLUDE NULLS (sampled FOR variable IN (temperature, humidity, ph, n, p, k))
    WHERE label <> ''
    GROUP BY ALL
),
setpoints AS (
    SELECT crop, variable, n_values, typical, lo, hi,
        CASE WHEN typical IS NOT NULL THEN least(greatest(typical, lo), hi) END AS setpoint
    FROM medians JOIN limits USING (variable)
),
choices AS (
    SELECT tray_id, ts, selected_crop AS crop
    FROM crop_selections
    WHERE selected_crop <> ''
    QUALIFY row_number() OVER (PARTITION BY tray_id, ts ORDER BY ts DESC, poll_id DESC) = 1
),
grown AS (
    SELECT v.*, crop
    FROM valid_values v ASOF JOIN choices c ON c.tray_id = v.tray_id AND c.ts <= v.ts
)
SELECT tray_id, crop, variable, setpoint,
    count(*) AS n_values,
    avg(setpoint - measured) AS mean_error,
    avg(abs(setpoint - measured)) AS mean_abs_error
FROM grown JOIN setpoints USING (crop, variable)
WHERE setpoint IS NOT NULL
GROUP BY ALL
