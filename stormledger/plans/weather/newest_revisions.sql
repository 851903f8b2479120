-- The archive's newest row of each grid point and hour.
SELECT * FROM weather_hourly
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, observed_at ORDER BY reading_id DESC) = 1
