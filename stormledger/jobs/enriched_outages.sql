-- The weather rows that the enrichment adds, without their source and time.
SELECT outage.* EXCLUDE (grid_latitude, grid_longitude, start_hour),
       if(isnan(COLUMNS('_(c|kph|mm|pct|hpa)$')), NULL, COLUMNS('_(c|kph|mm|pct|hpa)$')) AS "\0"
FROM (
    SELECT DISTINCT objectid, incident_id, start_time, latitude, longitude, grid_latitude, grid_longitude, start_hour
    FROM {{placed_outages}} ANTI JOIN weather_data USING (objectid) WHERE objectid IS NOT NULL
) outage JOIN {{newest_revisions}} reading
  ON reading.latitude = grid_latitude AND reading.longitude = grid_longitude AND observed_at = start_hour
