-- Each camera result with every condition's last valid value of the past minute.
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
results AS (
    SELECT DISTINCT result_id, tray_id, ts FROM vision_results
),
used AS (
    SELECT result_id, variable, measured, v.ts AS measured_at
    FROM results r JOIN valid_values v
        ON v.tray_id = r.tray_id AND epoch_us(r.ts) - epoch_us(v.ts) BETWEEN 0 AND 60000000
    QUALIFY row_number() OVER (
        PARTITION BY result_id, variable ORDER BY v.ts DESC, reading_id DESC
    ) = 1
)
SELECT result_id, tray_id, ts,
    max(measured) FILTER (variable = 'temperature') AS temperature,
    max(measured) FILTER (variable = 'humidity') AS humidity,
    max(measured) FILTER (variable = 'ph') AS ph,
    max(measured) FILTER (variable = 'n') AS n,
    max(measured) FILTER (variable = 'p') AS p,
    max(measured) FILTER (variable = 'k') AS k,
    min(measured_at) AS oldest_ts
FROM results LEFT JOIN used USING (result_id)
GROUP BY ALL
