-- The stored outages after each outage's newest polled state is applied.
WITH polled AS (
    SELECT * FROM (SELECT DISTINCT * FROM outage_features)
    QUALIFY objectid IS NULL OR row_number() OVER (PARTITION BY objectid ORDER BY polled_at DESC, feature_id DESC) = 1
), records AS {{cleaned_features}}
SELECT * FROM {{upserted_outages}}
