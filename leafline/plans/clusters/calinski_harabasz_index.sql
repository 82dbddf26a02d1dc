-- The sums of squares within and between the clusters, and their scaled ratio.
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
offsets AS (
    SELECT image_path, cluster_id, z,
        avg(z) OVER (PARTITION BY cluster_id, dim) AS centre,
        avg(z) OVER (PARTITION BY dim) AS overall
    FROM members
),
totals AS (
    SELECT count(DISTINCT image_path) AS n_images,
        count(DISTINCT cluster_id)::INTEGER AS n_clusters,
        coalesce(sum((z - centre) ** 2), 0) AS within_ss,
        coalesce(sum((centre - overall) ** 2), 0) AS between_ss
    FROM offsets
)
SELECT *,
    CASE WHEN n_clusters < 2 OR n_clusters >= n_images THEN NULL
         WHEN within_ss = 0 THEN 1
         ELSE between_ss / (n_clusters - 1) / (within_ss / (n_images - n_clusters))
    END AS calinski_harabasz
FROM totals
