-- Every category with its position among its column's values in code point order.
WITH counts AS (
    SELECT column_name, category, count(*) AS n_samples
    FROM crop_samples
    UNPIVOT (category FOR column_name IN (label, soil_type, water_source_type, growth_stage))
    WHERE category <> ''
    GROUP BY ALL
)
SELECT column_name, category,
    (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INTEGER AS code,
    n_samples
FROM counts
