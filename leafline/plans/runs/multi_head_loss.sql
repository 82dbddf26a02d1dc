-- Per scored batch, each head's mean loss and their weighted total.
WITH usable AS (
    SELECT *, cls_logits::DOUBLE[] AS cls, fused_logits::DOUBLE[] AS fused
    FROM eval_scores
    WHERE label BETWEEN 0 AND 6 AND isfinite(intensity)
        AND len(cls_logits) = 7 AND len([x FOR x IN cls_logits IF isfinite(x)]) = 7
        AND len(fused_logits) = 7 AND len([x FOR x IN fused_logits IF isfinite(x)]) = 7
)
SELECT run_id, split, batch_no, count(*) AS n_images,
    avg(ln(list_sum([exp(x - list_max(cls)) FOR x IN cls])) + list_max(cls) - cls[label + 1])
        AS cls_loss,
    avg(ln(list_sum([exp(x - list_max(fused)) FOR x IN fused])) + list_max(fused)
        - fused[label + 1])
        AS fused_loss,
    avg((intensity::DOUBLE - 0.5) ** 2) AS intensity_loss,
    0.4 * cls_loss + 0.5 * fused_loss + 0.1 * intensity_loss AS total_loss
FROM usable
GROUP BY run_id, split, batch_no
