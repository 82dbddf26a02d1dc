-- Each crop's median conditions, clipped to the growing limits.
WITH limits (variable, lo, hi) AS (
    VALUES ('temperature', 18::DOUBLE, 35::DOUBLE),
           ('humidity', 40::DOUBLE, 90::DOUBLE),
           ('ph', 5.5::DOUBLE, 7.5::DOUBLE),
           ('n', 20::DOUBLE, 180::DOUBLE),
           ('p', 10::DOUBLE, 120::DOUBLE),
           ('k', 20::DOUBLE, 180::DOUBLE)
),
medians AS (
    SELECT label AS crop, variable,
        count(*) FILTER (isfinite(sampled)) AS n_values,
        median(sampled) FILTER (isfinite(sampled)) AS typical
    FROM crop_samples
    UNPIVOT INCLUDE NULLS (sampled FOR variable IN (temperature, humidity, ph, n, p, k))
    WHERE label <> ''
    GROUP BY ALL
),
setpoints AS (
    SELECT crop, variable, n_values, typical, lo, hi,
        CASE WHEN typical IS NOT NULL THEN least(greatest(typical, lo), hi) END AS setpoint
    FROM medians JOIN limits USING (variable)
)
SELECT * FROM setpoints
