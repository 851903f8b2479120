-- The errors of outlook and persistence on the hours where both can be scored.
WITH series AS {{reading_values}}, forecasts AS (
    SELECT latitude, longitude, ds AS observed_at, issued_at, measure, value AS outlook,
           date_diff('second', issued_at, ds) / 3600 AS lead
    FROM {{outlook_entries}}, {{measure_rows}}
), known AS (
    SELECT latitude, longitude, issued_at, measure, arg_max(value, observed_at) AS persistence
    FROM (SELECT DISTINCT latitude, longitude, issued_at FROM weather_outlooks) JOIN series USING (latitude, longitude)
    WHERE observed_at <= issued_at AND value IS NOT NULL GROUP BY ALL
)
SELECT measure, lead::INT AS lead_hours, count(*) AS cases, avg(abs(outlook - value)) AS outlook_mae,
       avg(abs(persistence - value)) AS persistence_mae
FROM forecasts
JOIN known USING (latitude, longitude, issued_at, measure)
JOIN series USING (latitude, longitude, observed_at, measure)
WHERE lead BETWEEN 1 AND 24 AND lead = floor(lead) AND outlook IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
