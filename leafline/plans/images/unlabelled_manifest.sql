-- The image files directly in the unlabelled folder.
SELECT path,
    split_part(path, '/', -1) AS file_name,
    lower(split_part(path, '.', -1)) AS extension,
    octet_length(content) AS n_bytes
FROM leaf_files
WHERE regexp_full_match(path, 'unlabeled/[^/]*\.(?i:png|jpe?g)')
