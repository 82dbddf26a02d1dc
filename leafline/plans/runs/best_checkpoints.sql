-- The epochs that strictly beat their run's best validation accuracy so far.
WITH epochs AS (
    SELECT run_id, epoch, sum(correct) / greatest(sum(total), 1) AS val_accuracy
    FROM (SELECT DISTINCT * FROM training_log)
    WHERE phase = 'val' AND correct IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, greatest(0, max(val_accuracy) OVER earlier) AS best_before,
        val_accuracy > best_before AS saved
    FROM epochs
    WINDOW earlier AS (
        PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT *, saved AND epoch = max(epoch) FILTER (saved) OVER (PARTITION BY run_id) AS is_final
FROM compared
