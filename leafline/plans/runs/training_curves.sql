-- Per run and epoch: the mean training loss and the validation accuracy.
WITH epochs AS (
    SELECT run_id, epoch, sum(correct) / greatest(sum(total), 1) AS val_accuracy
    FROM (SELECT DISTINCT * FROM training_log)
    WHERE phase = 'val' AND correct IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
),
losses AS (
    SELECT run_id, epoch,
        count(*) FILTER (phase = 'train' AND isfinite(loss)) AS n_batches,
        count(*) FILTER (phase = 'train') - n_batches AS n_bad_batches,
        coalesce(sum(loss) FILTER (phase = 'train' AND isfinite(loss)), 0) / greatest(n_batches, 1)
            AS mean_loss
    FROM (SELECT DISTINCT * FROM training_log)
    GROUP BY run_id, epoch
)
SELECT * FROM losses LEFT JOIN epochs USING (run_id, epoch)
