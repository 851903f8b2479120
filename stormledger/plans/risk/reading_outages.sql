-- Every reading with the unplanned outages that began at its point and hour.
SELECT reading.*, count(outage_number) AS outages, count(DISTINCT incident_id) AS incidents,
       sum({{stored_customers}})::BIGINT AS customers
FROM {{readings}} reading LEFT JOIN (SELECT * FROM {{placed_outages}} WHERE outage_type <> 'Planned')
  ON reading.latitude = grid_latitude AND reading.longitude = grid_longitude AND observed_at = start_hour
GROUP BY ALL
