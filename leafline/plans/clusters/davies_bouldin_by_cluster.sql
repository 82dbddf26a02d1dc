-- Each cluster's scatter and worst overlap, and the mean of the worst overlaps.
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
),
clusters AS (
    SELECT cluster_id, n_images, scatter, list(centre ORDER BY dim) AS vector
    FROM (
        SELECT cluster_id, count(*) AS n_images, avg(distance) AS scatter
        FROM own_distances
        GROUP BY 1
    )
    JOIN centres USING (cluster_id)
    GROUP BY ALL
),
worst AS (
    SELECT one.cluster_id, one.n_images, one.scatter,
        if(
            list_distance(one.vector, other.vector) = 0,
            0,
            (one.scatter + other.scatter) / list_distance(one.vector, other.vector)
        ) AS worst_ratio,
        other.cluster_id AS worst_cluster_id
    FROM clusters one LEFT JOIN clusters other ON other.cluster_id <> one.cluster_id
    QUALIFY row_number() OVER (
        PARTITION BY one.cluster_id ORDER BY worst_ratio DESC, worst_cluster_id
    ) = 1
)
SELECT *, avg(worst_ratio) OVER () AS davies_bouldin FROM worst
