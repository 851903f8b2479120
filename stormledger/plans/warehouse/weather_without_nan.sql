-- The stored weather with NaN measures as null.
SELECT * EXCLUDE (temperature_c, windspeed_kph, precip_mm, apparent_temp_c, humidity_pct, pressure_hpa),
       if(isnan(COLUMNS('_(c|kph|mm|pct|hpa)$')), NULL, COLUMNS('_(c|kph|mm|pct|hpa)$')) AS "\0"
FROM weather_data
