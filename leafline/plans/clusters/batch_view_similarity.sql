-- The scaled cosine of every two different views of a contrastive batch.
WITH images AS (
    SELECT batch_id, image_path, view_a::DOUBLE[] AS a, view_b::DOUBLE[] AS b
    FROM leaf_embeddings
    WHERE batch_id IS NOT NULL
        AND len(view_a) = 128 AND len([x FOR x IN view_a IF isfinite(x)]) = 128
        AND len(view_b) = 128 AND len([x FOR x IN view_b IF isfinite(x)]) = 128
),
sides AS (
    SELECT *, greatest(sqrt(list_dot_product(vector, vector)), 1e-12) AS norm
    FROM (UNPIVOT images ON a, b INTO NAME side VALUE vector)
),
pairs AS (
    SELECT batch_id, one.image_path, one.side,
        other.image_path AS other_path,
        other.side AS other_side,
        list_dot_product(one.vector, other.vector) / one.norm / other.norm / 0.5 AS similarity,
        one.image_path = other.image_path AS is_positive
    FROM sides one JOIN sides other USING (batch_id)
    WHERE one.image_path <> other.image_path OR one.side <> other.side
)
SELECT * FROM pairs
