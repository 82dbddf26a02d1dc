-- The samples with gaps filled by the column's mean or its most frequent value.
SELECT sample_id, label,
    coalesce(nullif(soil_type, ''), (
        SELECT soil_type FROM crop_samples WHERE soil_type <> ''
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS soil_type,
    coalesce(nullif(water_source_type, ''), (
        SELECT water_source_type FROM crop_samples WHERE water_source_type <> ''
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS water_source_type,
    coalesce(nullif(growth_stage, ''), (
        SELECT growth_stage FROM crop_samples WHERE growth_stage <> ''
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS growth_stage,
    if(isfinite(temperature), temperature, avg(temperature) FILTER (isfinite(temperature)) OVER ())
        AS temperature,
    if(isfinite(humidity), humidity, avg(humidity) FILTER (isfinite(humidity)) OVER ())
        AS humidity,
    if(isfinite(ph), ph, avg(ph) FILTER (isfinite(ph)) OVER ()) AS ph,
    if(isfinite(n), n, avg(n) FILTER (isfinite(n)) OVER ()) AS n,
    if(isfinite(p), p, avg(p) FILTER (isfinite(p)) OVER ()) AS p,
    if(isfinite(k), k, avg(k) FILTER (isfinite(k)) OVER ()) AS k,
    if(isfinite(rainfall), rainfall, avg(rainfall) FILTER (isfinite(rainfall)) OVER ())
        AS rainfall,
    if(isfinite(sunlight), sunlight, avg(sunlight) FILTER (isfinite(sunlight)) OVER ())
        AS sunlight
FROM crop_samples
