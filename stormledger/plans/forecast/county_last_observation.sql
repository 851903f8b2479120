-- The observation that each county's forecast carries, per measure.
WITH picks AS (
    SELECT county, measure, max(start_hour) AS last_hour,
           first(pair ORDER BY start_hour DESC, start_time, incident_id, value) FILTER (value IS NOT NULL) AS pick
    FROM {{county_pairs}} pair GROUP BY county, measure
)
SELECT county, measure, pick.value AS carried_value, pick.incident_id AS incident_id, pick.start_hour AS observed_hour,
       last_hour, date_diff('hour', pick.start_hour, last_hour) AS age_hours
FROM picks
