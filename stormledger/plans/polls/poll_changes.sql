-- The polls at which an outage appears, returns or vanishes.
WITH seen AS (SELECT * FROM {{sightings}} JOIN {{polls}} USING (polled_at))
SELECT objectid, polled_at,
       CASE WHEN polled_at = min(polled_at) OVER (PARTITION BY objectid) THEN 'appeared' ELSE 'returned' END
           AS change_type,
       county, outagestatus
FROM seen
WHERE NOT EXISTS (FROM seen other WHERE other.objectid = seen.objectid AND other.polled_at = seen.previous_poll)
UNION ALL
SELECT objectid, next_poll, 'vanished', county, outagestatus
FROM seen
WHERE next_poll IS NOT NULL
  AND NOT EXISTS (FROM seen other WHERE other.objectid = seen.objectid AND other.polled_at = seen.next_poll)
