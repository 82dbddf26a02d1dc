-- Each tray's newest reading.
SELECT tray_id, reading_id, ts, temperature, humidity, ph, n, p, k,
    moisture, soil_temp, conductivity, lux, air_quality, water_level
FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY tray_id ORDER BY ts DESC, reading_id DESC) = 1
