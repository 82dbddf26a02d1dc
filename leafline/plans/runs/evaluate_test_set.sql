-- Each run's precision, recall, F1 and support per class, with averages and accuracy.
WITH predictions AS (
    SELECT *, list_position(fused_logits, list_max(fused_logits)) - 1 AS predicted
    FROM eval_scores
    WHERE split = 'test' AND label BETWEEN 0 AND 6
        AND len(fused_logits) = 7 AND len([x FOR x IN fused_logits IF isfinite(x)]) = 7
),
counts AS (
    SELECT run_id, class_id,
        count(*) FILTER (label = class_id AND predicted = class_id) AS hits,
        count(*) FILTER (predicted = class_id) AS claimed,
        count(*) FILTER (label = class_id) AS support
    FROM (SELECT *, unnest(range(7)) AS class_id FROM predictions)
    GROUP BY ALL
),
classes AS (
    SELECT *,
        if(claimed = 0, 0, hits / claimed) AS p,
        if(support = 0, 0, hits / support) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1
    FROM counts
)
SELECT run_id,
    ['Healthy', 'Water Stress', 'Nitrogen Deficiency', 'Phosphorus Deficiency',
     'Potassium Deficiency', 'Temperature Stress', 'pH Imbalance'][class_id + 1] AS item,
    p AS "precision", r AS recall, f1, support
FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg',
    weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f1, support),
    sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy',
    avg((label = predicted)::INTEGER) AS hit_rate, hit_rate, hit_rate, count(*)
FROM predictions GROUP BY run_id
