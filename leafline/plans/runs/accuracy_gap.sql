-- Each run's accuracy per split, and the gap from validation to test.
WITH predictions AS (
    SELECT *, list_position(fused_logits, list_max(fused_logits)) - 1 AS predicted
    FROM eval_scores
    WHERE label BETWEEN 0 AND 6
        AND len(fused_logits) = 7 AND len([x FOR x IN fused_logits IF isfinite(x)]) = 7
)
SELECT run_id,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'val') AS n_val,
    count(*) FILTER (split = 'test') AS n_test,
    count(*) FILTER (split = 'train' AND label = predicted) / greatest(n_train, 1)
        AS train_accuracy,
    count(*) FILTER (split = 'val' AND label = predicted) / greatest(n_val, 1) AS val_accuracy,
    count(*) FILTER (split = 'test' AND label = predicted) / greatest(n_test, 1) AS test_accuracy,
    if(n_val = 0 OR n_test = 0, NULL, val_accuracy - test_accuracy) AS gap
FROM (SELECT DISTINCT run_id FROM eval_scores) LEFT JOIN predictions USING (run_id)
GROUP BY run_id
