-- Each point's runs of risky hours.
WITH risky AS (
    SELECT *, lag(observed_at) OVER (PARTITION BY latitude, longitude ORDER BY observed_at)
              IS DISTINCT FROM observed_at - INTERVAL 1 HOUR AS begins
    FROM {{reading_outages}} WHERE {{at_risk}}
), runs AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY latitude, longitude ORDER BY observed_at) AS run FROM risky
)
SELECT latitude, longitude, min(observed_at) AS first_hour, max(observed_at) AS last_hour, count(*) AS hours,
       max(windspeed_kph) AS peak_windspeed_kph, sum(outages)::BIGINT AS outages
FROM runs
GROUP BY latitude, longitude, run
