-- The features that landed in time, per county and sliding hour.
SELECT coalesce(county, 'Unknown') AS county, time_bucket(INTERVAL 15 MINUTE, polled_at) - back AS window_start,
       count(DISTINCT feature_id) AS features, count(DISTINCT objectid) AS outages,
       count(DISTINCT objectid) FILTER (outagetype <> 'Planned') AS unplanned_outages
FROM (SELECT *, to_minutes(unnest([0, 15, 30, 45])) AS back FROM outage_features)
WHERE landed_at <= polled_at + INTERVAL 6 HOUR
GROUP BY 1, 2
