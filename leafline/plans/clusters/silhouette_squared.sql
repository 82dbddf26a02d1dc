-- Each image's silhouette by squared Euclidean distances.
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
vectors AS (
    SELECT image_path, cluster_id, list(z ORDER BY dim) AS vector FROM members GROUP BY ALL
),
to_clusters AS (
    SELECT one.image_path, other.cluster_id = one.cluster_id AS is_own,
        avg(list_distance(one.vector, other.vector) ** 2) AS distance
    FROM vectors one JOIN vectors other ON other.image_path <> one.image_path
    GROUP BY one.image_path, one.cluster_id, other.cluster_id
),
silhouettes AS (
    SELECT image_path, cluster_id,
        min(distance) FILTER (is_own) AS a,
        min(distance) FILTER (NOT is_own) AS b,
        CASE WHEN b IS NULL THEN NULL
             WHEN a IS NULL OR greatest(a, b) = 0 THEN 0
             ELSE (b - a) / greatest(a, b) END AS score
    FROM vectors LEFT JOIN to_clusters USING (image_path)
    GROUP BY image_path, cluster_id
)
SELECT image_path, cluster_id, score AS squared_silhouette FROM silhouettes
