-- The softmax of the fused logits and the class that it names.
WITH logits AS (
    SELECT score_id, fused_logits::DOUBLE[] AS raw,
        list_position(fused_logits, list_max(fused_logits)) - 1 AS class_id
    FROM eval_scores
    WHERE len(fused_logits) = 7 AND len([x FOR x IN fused_logits IF isfinite(x)]) = 7
),
exponentials AS (
    SELECT *, [exp(x - list_max(raw)) FOR x IN raw] AS odds FROM logits
)
SELECT score_id, [x / list_sum(odds) FOR x IN odds] AS probs, class_id,
    ['Healthy', 'Water Stress', 'Nitrogen Deficiency', 'Phosphorus Deficiency',
     'Potassium Deficiency', 'Temperature Stress', 'pH Imbalance'][class_id + 1] AS class_name,
    1 / list_sum(odds) AS confidence
FROM exponentials
