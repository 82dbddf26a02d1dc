-- Where each run stops under a patience of 10 epochs and a limit of 50.
WITH epochs AS (
    SELECT run_id, epoch, sum(correct) / greatest(sum(total), 1) AS val_accuracy
    FROM (SELECT DISTINCT * FROM training_log)
    WHERE phase = 'val' AND correct IS NOT NULL AND total IS NOT NULL AND epoch BETWEEN 1 AND 50
    GROUP BY ALL
),
tracked AS (
    SELECT run_id, now.epoch, best.epoch AS best_epoch, best.val_accuracy AS best_accuracy,
        now.epoch - best.epoch >= 10 AS stops
    FROM epochs now JOIN epochs best USING (run_id)
    WHERE best.epoch <= now.epoch
    QUALIFY row_number() OVER (
        PARTITION BY run_id, now.epoch ORDER BY best.val_accuracy DESC, best.epoch
    ) = 1
)
SELECT run_id, epoch AS stop_epoch,
    CASE WHEN stops THEN 'patience' WHEN epoch = 50 THEN 'max_epochs' ELSE 'log_ended' END
        AS reason,
    best_epoch, best_accuracy
FROM tracked
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY stops DESC, if(stops, epoch, -epoch)) = 1
