-- The samples as they come back from CSV: unchanged, except that empty text and NaN are null.
SELECT sample_id,
    nullif(label, '') AS label,
    nullif(soil_type, '') AS soil_type,
    nullif(water_source_type, '') AS water_source_type,
    nullif(growth_stage, '') AS growth_stage,
    if(isnan(temperature), NULL, temperature) AS temperature,
    if(isnan(humidity), NULL, humidity) AS humidity,
    if(isnan(ph), NULL, ph) AS ph,
    if(isnan(n), NULL, n) AS n,
    if(isnan(p), NULL, p) AS p,
    if(isnan(k), NULL, k) AS k,
    if(isnan(rainfall), NULL, rainfall) AS rainfall,
    if(isnan(sunlight), NULL, sunlight) AS sunlight
FROM crop_samples
