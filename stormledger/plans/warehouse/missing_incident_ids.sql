-- The source rows that fail the not-null tests, each with the one id that its objectid has elsewhere.
WITH failing AS (
    SELECT 'outage_data' AS table_name, objectid, start_time FROM {{unplanned_outages}} WHERE incident_id IS NULL
    UNION ALL SELECT 'weather_data', objectid, start_time FROM weather_data WHERE incident_id IS NULL
), carried AS (
    SELECT objectid, nullif(incident_id, '') AS incident_id FROM outage_data
    UNION SELECT objectid, nullif(incident_id, '') FROM weather_data
), candidates AS (
    SELECT objectid, count(incident_id) AS known_ids, min(incident_id) AS incident_id FROM carried GROUP BY objectid
)
SELECT failing.*, coalesce(known_ids, 0) AS known_ids, if(known_ids = 1, incident_id, NULL) AS suggested_incident_id
FROM failing LEFT JOIN candidates USING (objectid)
