-- The joined rows per combination of rule outcomes.
WITH tested AS (SELECT *, unnest({{rule_outcomes}}) FROM {{joined_rows}})
SELECT wind, precip, temperature, humidity, pressure, count(*) AS joined_rows, count(DISTINCT incident_id) AS incidents,
       count(*) FILTER (
           coalesce(temperature_c, windspeed_kph, precip_mm, apparent_temp_c, humidity_pct, pressure_hpa) IS NULL
       ) AS without_weather,
       count(*) / (SELECT count(*) FROM tested) AS share
FROM tested
GROUP BY wind, precip, temperature, humidity, pressure
