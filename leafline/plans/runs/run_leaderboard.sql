-- Each model's ten best runs by validation accuracy, with their test accuracy.
WITH epochs AS (
    SELECT model, run_id, epoch, sum(correct) / greatest(sum(total), 1) AS val_accuracy
    FROM (SELECT DISTINCT * FROM training_log)
    WHERE phase = 'val' AND correct IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *
    FROM epochs
    QUALIFY row_number() OVER (PARTITION BY model, run_id ORDER BY val_accuracy DESC, epoch) = 1
),
predictions AS (
    SELECT *, list_position(fused_logits, list_max(fused_logits)) - 1 AS predicted
    FROM eval_scores
    WHERE split = 'test' AND label BETWEEN 0 AND 6
        AND len(fused_logits) = 7 AND len([x FOR x IN fused_logits IF isfinite(x)]) = 7
),
tested AS (
    SELECT run_id, avg((label = predicted)::INTEGER) AS test_accuracy FROM predictions GROUP BY ALL
)
SELECT model,
    (row_number() OVER (PARTITION BY model ORDER BY val_accuracy DESC, run_id))::INTEGER AS place,
    run_id, epoch AS best_epoch, val_accuracy, test_accuracy
FROM runs LEFT JOIN tested USING (run_id)
QUALIFY place <= 10
