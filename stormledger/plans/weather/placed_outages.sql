-- The stored outages, numbered, each with its nearest grid point and its start hour.
SELECT *, row_number() OVER () AS outage_number, date_trunc('hour', start_time) AS start_hour,
       floor(latitude * 4 + 0.5) / 4 AS grid_latitude, floor(longitude * 4 + 0.5) / 4 AS grid_longitude
FROM outage_data
