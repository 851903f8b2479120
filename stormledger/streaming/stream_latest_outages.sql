-- Each outage's most recently polled state.
WITH polled AS (
    SELECT * FROM outage_features WHERE objectid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY polled_at DESC, feature_id DESC) = 1
)
SELECT objectid, feature_id, polled_at, incident_id, county, status, end_time, customers_affected
FROM {{cleaned_features}}
