-- Each column's role, place among the features, missing values and distinct values.
WITH roles (column_name, role, feature_index) AS (
    VALUES ('label', 'target', NULL),
           ('soil_type', 'category', 0),
           ('water_source_type', 'category', 1),
           ('growth_stage', 'category', 2),
           ('temperature', 'numeric', 3),
           ('humidity', 'numeric', 4),
           ('ph', 'numeric', 5),
           ('n', 'numeric', 6),
           ('p', 'numeric', 7),
           ('k', 'numeric', 8),
           ('rainfall', 'numeric', 9),
           ('sunlight', 'numeric', 10)
),
present AS (
    SELECT column_name, count(*) AS n_values, count(DISTINCT word) AS n_different
    FROM crop_samples
    UNPIVOT (word FOR column_name IN (label, soil_type, water_source_type, growth_stage))
    WHERE word <> ''
    GROUP BY ALL
    UNION ALL
    SELECT column_name, count(*), count(DISTINCT number)
    FROM crop_samples
    UNPIVOT (number FOR column_name IN (temperature, humidity, ph, n, p, k, rainfall, sunlight))
    WHERE isfinite(number)
    GROUP BY ALL
)
SELECT column_name, role, feature_index,
    (SELECT count(*) FROM crop_samples) - coalesce(n_values, 0) AS n_missing,
    coalesce(n_different, 0) AS n_distinct
FROM roles LEFT JOIN present USING (column_name)
