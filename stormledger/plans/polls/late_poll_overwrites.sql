-- Features that landed after a newer poll of their outage, and the first later one that repairs that.
WITH arrivals AS (
    SELECT *, row_number() OVER landing AS position,
           max(polled_at) OVER (landing ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_polled_at
    FROM (SELECT DISTINCT feature_id, objectid, polled_at, landed_at FROM outage_features WHERE objectid IS NOT NULL)
    WINDOW landing AS (PARTITION BY objectid ORDER BY landed_at, feature_id)
)
SELECT feature_id, objectid, polled_at, newest_polled_at,
       (SELECT min(landed_at) FROM arrivals later
        WHERE later.objectid = stale.objectid AND later.position > stale.position
          AND later.polled_at >= stale.newest_polled_at) AS repaired_at
FROM arrivals stale
WHERE newest_polled_at > polled_at
