-- Up to 1,000 evenly spaced, linearly interpolated quantiles of each numeric column.
WITH sorted AS (
    SELECT variable, sampled,
        row_number() OVER (PARTITION BY variable ORDER BY sampled) - 1 AS place
    FROM crop_samples
    UNPIVOT (sampled FOR variable IN (temperature, humidity, ph, n, p, k, rainfall, sunlight))
    WHERE isfinite(sampled)
),
numbered AS (
    SELECT variable, n_values, unnest(range(least(n_values, 1000)))::INTEGER AS knot_no
    FROM (SELECT variable, count(*) AS n_values FROM sorted GROUP BY ALL)
),
knots AS (
    SELECT variable, knot_no,
        knot_no / greatest(least(n_values, 1000) - 1, 1) AS level,
        level * (n_values - 1) AS place
    FROM numbered
)
SELECT k.variable, knot_no, level,
    low.sampled + (high.sampled - low.sampled) * (k.place - low.place) AS knot
FROM knots k
JOIN sorted low ON low.variable = k.variable AND low.place = floor(k.place)
JOIN sorted high ON high.variable = k.variable AND high.place = ceil(k.place)
