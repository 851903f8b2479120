-- Every hour of each point, with missing values interpolated in time.
WITH readings AS {{readings}}, hours AS (
    SELECT latitude, longitude,
           unnest(generate_series(min(observed_at), max(observed_at), INTERVAL 1 HOUR)) AS observed_at
    FROM readings GROUP BY latitude, longitude
), known AS (
    SELECT latitude, longitude, observed_at, reading_id, measure, value AS present,
           if(value IS NULL, NULL, {'t': epoch(observed_at), 'v': value}) AS point
    FROM hours LEFT JOIN readings USING (latitude, longitude, observed_at), {{measure_rows}}
), anchored AS (
    SELECT *, last_value(point IGNORE NULLS) OVER (series ORDER BY observed_at) AS a,
           last_value(point IGNORE NULLS) OVER (series ORDER BY observed_at DESC) AS b
    FROM known WINDOW series AS (PARTITION BY latitude, longitude, measure)
), filled AS (
    SELECT *, coalesce(present, a.v + (b.v - a.v) * ((epoch(observed_at) - a.t) / (b.t - a.t))) AS value FROM anchored
)
SELECT latitude, longitude, observed_at, unnest({{measure_columns}}),
       count(reading_id) > 0 AS has_reading, (count(value) - count(present))::INT AS filled_values
FROM filled
GROUP BY latitude, longitude, observed_at
