-- What each poll delivers, inserts and updates. The sample is its least feature.
WITH marked AS (
    SELECT *, polled_at = min(polled_at) OVER (PARTITION BY objectid)
              AND NOT EXISTS (FROM outage_data WHERE outage_data.objectid = outage_features.objectid) AS is_new
    FROM outage_features
)
SELECT polled_at, count(*) AS delivered, count(DISTINCT feature_id) AS features,
       count(DISTINCT feature_id) FILTER (objectid IS NULL) AS keyless,
       count(DISTINCT objectid) FILTER (is_new) AS inserted,
       count(DISTINCT objectid) FILTER (NOT is_new) AS updated,
       max(date_diff('second', polled_at, landed_at)) AS max_delay_seconds, min(feature_id) AS sample_feature_id
FROM marked
GROUP BY polled_at
