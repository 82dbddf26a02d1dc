-- The controller's error, running error sum and response at every valid value.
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
advised AS (
    SELECT tray_id, unnest(ai_output.suggested_conditions)
    FROM tray_states
    WHERE ai_output.predicted_crop <> ''
),
setpoints AS (
    UNPIVOT advised ON temperature, humidity, ph, n, p, k INTO NAME variable VALUE setpoint
),
steps AS (
    SELECT *, setpoint - measured AS error
    FROM valid_values JOIN setpoints USING (tray_id, variable)
    WHERE isfinite(setpoint)
)
SELECT reading_id, variable, tray_id, error,
    sum(error) OVER (PARTITION BY tray_id, variable ORDER BY ts, reading_id) AS error_sum,
    0.8 * error + 0.05 * error_sum AS response
FROM steps
