-- The image files of the split and class folders, with the classes numbered by name.
SELECT path,
    split_part(path, '/', 2) AS split,
    split_part(path, '/', 3) AS class_name,
    (dense_rank() OVER (ORDER BY class_name) - 1)::INTEGER AS class_id
FROM leaf_files
WHERE regexp_full_match(path, '(?s)dataset/(train|val|test)/[^/]+/.*\.(?i:png|jpe?g)')
