-- The place of each distinct feature.
WITH polled AS (SELECT DISTINCT * FROM outage_features)
SELECT feature_id, objectid, longitude, latitude FROM {{cleaned_features}}
