-- One row per run of an outage's sightings with the same tracked values.
WITH states AS (
    SELECT *, struct_pack(incidentid, estimatedrestoredate, cause, impactedcustomers, outagestatus) AS tracked
    FROM {{sightings}}
), numbered AS (
    SELECT *, (sum(is_change::INT) OVER (PARTITION BY objectid ORDER BY polled_at))::INT AS version
    FROM (
        SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY objectid ORDER BY polled_at) AS is_change
        FROM states
    )
)
SELECT objectid, version, min(polled_at) AS valid_from,
       lead(min(polled_at)) OVER (PARTITION BY objectid ORDER BY version) AS valid_to,
       incidentid, estimatedrestoredate, cause, impactedcustomers, outagestatus, count(*) AS sightings
FROM numbered
GROUP BY objectid, version, incidentid, estimatedrestoredate, cause, impactedcustomers, outagestatus
