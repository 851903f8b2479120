-- One row per readable time of each distinct outlook.
WITH positions AS (
    SELECT *, unnest(hourly.local_time) AS written, generate_subscripts(hourly.local_time, 1) AS i
    FROM (SELECT DISTINCT * FROM weather_outlooks)
), entries AS (
    SELECT latitude, longitude, outlook_id, issued_at, i,
           try_strptime(written, '%Y-%m-%dT%H:%M') - to_seconds(utc_offset_seconds) AS ds,
           hourly.temperature_c[i] AS temperature_c, hourly.windspeed_kph[i] AS windspeed_kph,
           hourly.precip_mm[i] AS precip_mm, hourly.apparent_temp_c[i] AS apparent_temp_c,
           hourly.humidity_pct[i] AS humidity_pct, hourly.pressure_hpa[i] AS pressure_hpa
    FROM positions WHERE strftime(try_strptime(written, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = written
)
SELECT latitude, longitude, ds, outlook_id, issued_at, i,
       if(isfinite(COLUMNS('_(c|kph|mm|pct|hpa)$')), COLUMNS('_(c|kph|mm|pct|hpa)$'), NULL) AS "\0"
FROM entries
