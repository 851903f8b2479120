-- The cleaned attributes of each distinct feature.
WITH polled AS (SELECT DISTINCT * FROM outage_features)
SELECT feature_id, objectid, incident_id, utility_company, start_time, end_time, cause, customers_affected,
       county, status, outage_type
FROM {{cleaned_features}}
