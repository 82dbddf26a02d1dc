-- Each camera result blended with the gate of its tray's last reading of the past minute.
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
),
results AS (
    SELECT DISTINCT result_id, tray_id, ts,
        CASE WHEN len(probs) = 7 AND len([x FOR x IN probs IF isfinite(x)]) = 7 THEN probs END
            AS probs
    FROM vision_results
),
sources AS (
    SELECT result_id, r.tray_id, probs, reading_id, n_breaches, gate
    FROM results r LEFT JOIN gates g
        ON g.tray_id = r.tray_id AND g.ts BETWEEN r.ts - INTERVAL 60 SECONDS AND r.ts
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY g.ts DESC, reading_id DESC) = 1
),
scored AS (
    SELECT *,
        CASE WHEN probs IS NOT NULL AND n_breaches > 0 THEN 'fused'
             WHEN probs IS NOT NULL THEN 'vision'
             WHEN reading_id IS NOT NULL THEN 'sensor'
             ELSE 'none' END AS mode,
        CASE WHEN probs IS NOT NULL AND n_breaches > 0
                 THEN [0.7 * probs[i] + 0.3 * gate[i] FOR i IN range(1, 8)]
             WHEN probs IS NOT NULL THEN probs
             WHEN n_breaches > 0 THEN gate
             WHEN n_breaches = 0 THEN [1, 0, 0, 0, 0, 0, 0] END AS scores
    FROM sources
),
diagnosed AS (
    SELECT *, list_position([s >= list_max(scores) - 1e-9 FOR s IN scores], true) - 1 AS class_id
    FROM scored
)
SELECT result_id, tray_id, reading_id, mode, scores, class_id FROM diagnosed
