-- The 20 images of each cluster that lie nearest to its centre.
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
),
scaled AS (
    SELECT image_path, dim, (stored - mean) / divisor AS z FROM cells JOIN dimensions USING (dim)
),
assigned AS (
    SELECT image_path, min(cluster_id) AS cluster_id
    FROM cluster_assignments
    WHERE cluster_id IS NOT NULL
    GROUP BY ALL
),
members AS (
    SELECT * FROM scaled JOIN assigned USING (image_path)
),
centres AS (
    SELECT cluster_id, dim, avg(z) AS centre FROM members GROUP BY ALL
),
own_distances AS (
    SELECT cluster_id, image_path, sqrt(sum((z - centre) ** 2)) AS distance
    FROM members JOIN centres USING (cluster_id, dim)
    GROUP BY ALL
)
SELECT cluster_id,
    (row_number() OVER (PARTITION BY cluster_id ORDER BY round(distance, 6), image_path))::INTEGER
        AS place,
    image_path,
    distance,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM own_distances
QUALIFY place <= 20
