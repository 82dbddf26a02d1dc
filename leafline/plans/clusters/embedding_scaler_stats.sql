-- The mean and population spread of each dimension of the usable embeddings.
WITH cells AS (
    SELECT image_path, unnest(range(576))::INTEGER AS dim, unnest(embedding)::DOUBLE AS stored
    FROM leaf_embeddings
    WHERE len(embedding) = 576 AND len([x FOR x IN embedding IF isfinite(x)]) = 576
),
dimensions AS (
    SELECT dim, count(*) AS n_images, avg(stored) AS mean, stddev_pop(stored) AS std,
        if(min(stored) = max(stored), 1, std) AS divisor
    FROM cells
    GROUP BY dim
)
SELECT * FROM dimensions
