-- Each tray's newest reading, crop choice and usable camera result.
WITH trays AS (
    SELECT tray_id FROM sensor_readings
    UNION SELECT tray_id FROM crop_selections
    UNION SELECT tray_id FROM vision_results
),
reading AS (
    SELECT *
    FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY tray_id ORDER BY ts DESC, reading_id DESC) = 1
),
poll AS (
    SELECT *
    FROM crop_selections
    WHERE selected_crop <> ''
    QUALIFY row_number() OVER (PARTITION BY tray_id ORDER BY ts DESC, poll_id DESC) = 1
),
camera AS (
    SELECT *
    FROM vision_results
    WHERE len(probs) = 7 AND len([x FOR x IN probs IF isfinite(x)]) = 7
    QUALIFY row_number() OVER (PARTITION BY tray_id ORDER BY ts DESC, result_id DESC) = 1
)
SELECT tray_id, reading.ts AS reading_ts, temperature, humidity, ph, n, p, k, selected_crop,
    camera.ts AS vision_ts,
    ['Healthy', 'Water Stress', 'Nitrogen Deficiency', 'Phosphorus Deficiency',
     'Potassium Deficiency', 'Temperature Stress', 'pH Imbalance'][
        list_position(probs, list_max(probs))
    ] AS class_name,
    list_max(probs) AS confidence
FROM trays
LEFT JOIN reading USING (tray_id)
LEFT JOIN poll USING (tray_id)
LEFT JOIN camera USING (tray_id)
