-- Per source and class: how the diagnosis at each inspection agrees with the inspector's label.
WITH results AS (
    FROM vision_results
    WHERE len(probs) = 7 AND len([x FOR x IN probs IF isfinite(x)]) = 7
),
seen AS (
    SELECT i.image_path, i.health_class, r.tray_id, r.ts, r.probs
    FROM leaf_embeddings i
    JOIN results r ON r.tray_id = i.tray_id AND r.ts BETWEEN i.ts - INTERVAL 60 SECOND AND i.ts
    WHERE i.health_class BETWEEN 0 AND 6
    QUALIFY row_number() OVER (PARTITION BY i.image_path ORDER BY r.ts DESC, r.result_id DESC) = 1
),
paired AS (
    SELECT health_class, probs,
        [coalesce(breach, false)::INTEGER FOR breach IN [
            false, false, n >= 0 AND n < 20, p >= 0 AND p < 10, k >= 0 AND k < 20,
            isfinite(temperature) AND temperature BETWEEN -40 AND 80
                AND temperature NOT BETWEEN 18 AND 35,
            isfinite(ph) AND ph BETWEEN 0 AND 14 AND ph NOT BETWEEN 5.5 AND 7.5
        ]] AS breaches
    FROM seen s
    JOIN sensor_readings r
        ON r.tray_id = s.tray_id AND r.ts BETWEEN s.ts - INTERVAL 60 SECOND AND s.ts
    QUALIFY row_number() OVER (PARTITION BY image_path ORDER BY r.ts DESC, reading_id DESC) = 1
),
sources (source) AS (VALUES ('vision'), ('sensor'), ('fused')),
scored AS (
    SELECT source, health_class,
        CASE WHEN source = 'sensor' THEN breaches::DOUBLE[]
             WHEN source = 'vision' OR list_sum(breaches) = 0 THEN probs
             ELSE [0.7 * probs[i] + 0.3 * breaches[i] / list_sum(breaches) FOR i IN range(1, 8)]
        END AS scores
    FROM paired, sources
),
named AS (
    SELECT source, health_class,
        list_position([x >= list_max(scores) - 1e-9 FOR x IN scores], true) - 1 AS predicted
    FROM scored
),
counted AS (
    SELECT source, class_id::INTEGER AS class_id,
        count(*) FILTER (health_class = class_id) AS support,
        count(*) FILTER (predicted = class_id) AS n_predicted,
        count(*) FILTER (health_class = class_id AND predicted = class_id) AS hits,
        count(health_class) AS used,
        count(*) FILTER (health_class = predicted) AS all_hits
    FROM sources LEFT JOIN named USING (source), range(7) AS classes (class_id)
    GROUP BY ALL
)
SELECT source, class_id, support, n_predicted, hits,
    hits / greatest(n_predicted, 1) AS "precision",
    hits / greatest(support, 1) AS recall,
    all_hits / greatest(used, 1) AS accuracy
FROM counted
