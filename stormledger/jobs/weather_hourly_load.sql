-- The newest revision of each point and hour, with impossible values as null.
WITH checked AS (
    SELECT latitude, longitude, observed_at, reading_id, measure, value AS delivered,
           CASE WHEN NOT isfinite(value) THEN NULL
                WHEN measure IN ('windspeed_kph', 'precip_mm', 'humidity_pct') AND value < 0 THEN NULL
                WHEN measure = 'humidity_pct' AND value > 100 THEN NULL
                ELSE value END AS value
    FROM {{newest_revisions}}, {{measure_rows}}
), revisions AS (
    SELECT latitude, longitude, observed_at, count(DISTINCT reading_id) AS versions FROM weather_hourly GROUP BY ALL
)
SELECT latitude, longitude, observed_at, reading_id, unnest({{measure_columns}}), versions,
       (count(delivered) - count(value))::INT AS rejected_values
FROM checked JOIN revisions USING (latitude, longitude, observed_at)
GROUP BY latitude, longitude, observed_at, reading_id, versions
