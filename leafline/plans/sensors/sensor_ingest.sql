-- Every serial line with its status and its validated values.
WITH lines AS (
    SELECT DISTINCT line_id, tray_id, ts,
        CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
        END AS object
    FROM sensor_lines
),
members AS (
    -- An extracted string keeps its quotes, so only a JSON number survives the cast.
    SELECT line_id, tray_id, ts, if(object IS NULL, 'malformed', 'ok') AS status,
        try_cast(json_extract(object, '$.temperature')::VARCHAR AS DOUBLE) AS temperature,
        try_cast(json_extract(object, '$.humidity')::VARCHAR AS DOUBLE) AS humidity,
        try_cast(json_extract(object, '$.ph')::VARCHAR AS DOUBLE) AS ph,
        try_cast(json_extract(object, '$.N')::VARCHAR AS DOUBLE) AS n,
        try_cast(json_extract(object, '$.P')::VARCHAR AS DOUBLE) AS p,
        try_cast(json_extract(object, '$.K')::VARCHAR AS DOUBLE) AS k,
        try_cast(json_extract(object, '$.moisture')::VARCHAR AS DOUBLE) AS moisture,
        try_cast(json_extract(object, '$.soil_temp')::VARCHAR AS DOUBLE) AS soil_temp,
        try_cast(json_extract(object, '$.conductivity')::VARCHAR AS DOUBLE) AS conductivity,
        try_cast(json_extract(object, '$.lux')::VARCHAR AS DOUBLE) AS lux,
        try_cast(json_extract(object, '$.air_quality')::VARCHAR AS DOUBLE) AS air_quality,
        try_cast(json_extract(object, '$.water_level')::VARCHAR AS DOUBLE) AS water_level
    FROM lines
),
parsed AS (
    SELECT line_id, tray_id, ts, status,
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
            AS water_level
    FROM members
)
SELECT * FROM parsed
