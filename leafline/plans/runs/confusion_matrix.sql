-- All 49 cells of each run's confusion matrix on its test images.
WITH predictions AS (
    SELECT *, list_position(fused_logits, list_max(fused_logits)) - 1 AS predicted
    FROM eval_scores
    WHERE split = 'test' AND label BETWEEN 0 AND 6
        AND len(fused_logits) = 7 AND len([x FOR x IN fused_logits IF isfinite(x)]) = 7
),
cells AS (
    SELECT *, unnest(range(7))::INTEGER AS predicted_class
    FROM (SELECT run_id, unnest(range(7))::INTEGER AS true_class FROM predictions GROUP BY run_id)
)
SELECT cells.*, count(score_id) AS n_images
FROM cells LEFT JOIN predictions p
    ON p.run_id = cells.run_id AND label = true_class AND predicted = predicted_class
GROUP BY ALL
