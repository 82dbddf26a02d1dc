-- Every reading with impossible values as null, and how many there were.
WITH validated AS (
    SELECT DISTINCT reading_id, tray_id, ts,
        if(isfinite(temperature) AND temperature BETWEEN -40 AND 80, temperature, NULL)
            AS temperature,
        if(isfinite(humidity) AND humidity BETWEEN 0 AND 100, humidity, NULL) AS humidity,
        if(isfinite(ph) AND ph BETWEEN 0 AND 14, ph, NULL) AS ph,
        if(isfinite(n) AND n BETWEEN 0 AND 1999, n, NULL) AS n,
        if(isfinite(p) AND p BETWEEN 0 AND 1999, p, NULL) AS p,
        if(isfinite(k) AND k BETWEEN 0 AND 1999, k, NULL) AS k,
        if(isfinite(moisture) AND moisture BETWEEN 0 AND 100, moisture, NULL) AS moisture,
        if(isfinite(soil_temp) AND soil_temp BETWEEN -40 AND 80, soil_temp, NULL) AS soil_temp,
        if(isfinite(conductivity) AND conductivity BETWEEN 0 AND 20000, conductivity, NULL)
            AS conductivity,
        if(isfinite(lux) AND lux BETWEEN 1 AND 65535, lux, NULL) AS lux,
        if(isfinite(air_quality) AND air_quality BETWEEN 0 AND 4095, air_quality, NULL)
            AS air_quality,
        if(isfinite(water_level) AND water_level BETWEEN 0 AND 4095, water_level, NULL)
            AS water_level,
        list_count([
            temperature, humidity, ph, n, p, k,
            moisture, soil_temp, conductivity, lux, air_quality, water_level
        ]) AS n_present
    FROM sensor_readings
)
SELECT * EXCLUDE (n_present),
    (n_present - list_count([
        temperature, humidity, ph, n, p, k,
        moisture, soil_temp, conductivity, lux, air_quality, water_level
    ]))::INTEGER AS n_invalid
FROM validated
