-- Each cluster's rows and their percentage of all rows, to two decimals with halves to even.
SELECT cluster_id, count(*) AS image_count,
    round_even(1e4 * count(*) / (SELECT count(*) FROM cluster_assignments), 0) / 100 AS percentage
FROM cluster_assignments
WHERE cluster_id IS NOT NULL
GROUP BY cluster_id
