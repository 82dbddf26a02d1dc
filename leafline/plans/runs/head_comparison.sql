-- Per run and class: the test images that both heads, one of them or neither gets right.
WITH predictions AS (
    SELECT *, list_position(fused_logits, list_max(fused_logits)) - 1 AS predicted
    FROM eval_scores
    WHERE split = 'test' AND label BETWEEN 0 AND 6
        AND len(fused_logits) = 7 AND len([x FOR x IN fused_logits IF isfinite(x)]) = 7
),
outcomes AS (
    SELECT run_id, label,
        predicted = label AS fused,
        list_position(cls_logits, list_max(cls_logits)) - 1 = label AS cls
    FROM predictions
    WHERE len(cls_logits) = 7 AND len([x FOR x IN cls_logits IF isfinite(x)]) = 7
)
SELECT run_id, label, count(*) AS n_images,
    count(*) FILTER (fused AND cls) AS both_right,
    count(*) FILTER (fused AND NOT cls) AS fused_only,
    count(*) FILTER (NOT fused AND cls) AS cls_only,
    count(*) FILTER (NOT fused AND NOT cls) AS both_wrong
FROM outcomes
GROUP BY ALL
