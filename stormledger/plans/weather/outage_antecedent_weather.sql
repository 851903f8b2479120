-- The weather of the 24 hours that end with each outage's start hour.
SELECT objectid, start_time, count(reading_id) AS readings, max(windspeed_kph) AS max_windspeed_kph,
       sum(precip_mm) AS total_precip_mm, min(temperature_c) AS min_temperature_c,
       max(temperature_c) AS max_temperature_c, min(pressure_hpa) AS min_pressure_hpa
FROM {{placed_outages}} LEFT JOIN {{readings}} reading
  ON reading.latitude = grid_latitude AND reading.longitude = grid_longitude
 AND observed_at BETWEEN start_hour - INTERVAL 23 HOUR AND start_hour
GROUP BY outage_number, objectid, start_time
