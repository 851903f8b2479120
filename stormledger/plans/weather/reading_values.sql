-- One row per reading and measure, with the point's latest non-null value up to then.
SELECT latitude, longitude, observed_at, measure, value,
       last_value(value IGNORE NULLS) OVER (PARTITION BY latitude, longitude, measure ORDER BY observed_at) AS carried
FROM {{readings}}, {{measure_rows}}
