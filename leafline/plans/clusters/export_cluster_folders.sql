-- The file that ends up at each target in the cluster folders.
SELECT 'cluster_' || cluster_id || '/' || split_part(path, '/', -1) AS target_path,
    cluster_id,
    max(path) AS source_path,
    count(DISTINCT path) AS n_sources,
    arg_max(md5(content), path) AS content_md5
FROM cluster_assignments JOIN leaf_files ON path = image_path
WHERE cluster_id IS NOT NULL
GROUP BY ALL
