-- Incidents with forerunners within 500 metres and a week; 0.005 degrees of latitude are more than that.
WITH incidents AS (
    SELECT incident_id, start_time, latitude, longitude
    FROM {{outages_in_blocks}}
    WHERE incident_id IS NOT NULL AND start_time IS NOT NULL AND (latitude <> 0 OR longitude <> 0)
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY start_time, latitude, longitude) = 1
)
SELECT a.incident_id, a.start_time, count(*) AS forerunners,
       first(b.incident_id ORDER BY b.start_time DESC, b.incident_id) AS previous_incident_id,
       date_diff('second', max(b.start_time), a.start_time) AS seconds_since
FROM incidents a JOIN incidents b ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
WHERE date_diff('second', b.start_time, a.start_time) BETWEEN 1 AND 168 * 3600
  AND 2 * 6378137 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 500
GROUP BY a.incident_id, a.start_time
