-- Each outage's spells of being listed, from the features that landed in time.
WITH seen AS (
    SELECT * FROM outage_features WHERE objectid IS NOT NULL AND landed_at <= polled_at + INTERVAL 6 HOUR
    QUALIFY row_number() OVER (PARTITION BY objectid, polled_at ORDER BY feature_id DESC) = 1
), spells AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 30 MINUTE) OVER (PARTITION BY objectid ORDER BY polled_at) AS spell
    FROM (SELECT *, polled_at - lag(polled_at) OVER (PARTITION BY objectid ORDER BY polled_at) AS silence FROM seen)
)
SELECT objectid, min(polled_at) AS first_seen, max(polled_at) AS last_seen, count(*) AS sightings,
       coalesce(last(outagestatus ORDER BY polled_at), 'Unknown') AS last_status
FROM spells
GROUP BY objectid, spell
