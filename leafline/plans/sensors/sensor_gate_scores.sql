-- Each reading's breaches as scores of the seven health classes.
WITH breached AS (
    SELECT DISTINCT reading_id, tray_id, ts, [
        0,
        0,
        if(isfinite(n) AND n >= 0 AND n < 20, 1, 0),
        if(isfinite(p) AND p >= 0 AND p < 10, 1, 0),
        if(isfinite(k) AND k >= 0 AND k < 20, 1, 0),
        if(isfinite(temperature) AND temperature BETWEEN -40 AND 80
            AND temperature NOT BETWEEN 18 AND 35, 1, 0),
        if(isfinite(ph) AND ph BETWEEN 0 AND 14 AND ph NOT BETWEEN 5.5 AND 7.5, 1, 0)
    ] AS breaches
    FROM sensor_readings
),
gates AS (
    SELECT reading_id, tray_id, ts, n_breaches,
        [breach / greatest(n_breaches, 1) FOR breach IN breaches]::DOUBLE[] AS gate
    FROM (SELECT *, list_sum(breaches)::INTEGER AS n_breaches FROM breached)
)
SELECT reading_id, tray_id, n_breaches, gate, list_position(gate, list_max(gate)) - 1 AS class_id
FROM gates
