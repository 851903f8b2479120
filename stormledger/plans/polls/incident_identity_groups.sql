-- Outages chained by shared incident ids: the least id spreads along the links until nothing changes.
WITH RECURSIVE carried AS (
    SELECT objectid, nullif(incident_id, '') AS incident FROM outage_data WHERE objectid IS NOT NULL
    UNION SELECT objectid, nullif(incidentid, '') FROM outage_features WHERE objectid IS NOT NULL
), labels(objectid, group_id) USING KEY (objectid) AS (
    SELECT DISTINCT objectid, objectid FROM carried
    UNION ALL
    SELECT other.objectid, min(labels.group_id)
    FROM labels JOIN carried own USING (objectid) JOIN carried other USING (incident)
    JOIN recurring.labels known ON known.objectid = other.objectid
    WHERE labels.group_id < known.group_id
    GROUP BY other.objectid
), sizes AS (
    SELECT group_id, count(DISTINCT objectid) AS group_objects, count(DISTINCT incident) AS group_incidents
    FROM labels JOIN carried USING (objectid) GROUP BY group_id
)
SELECT objectid, group_id, group_objects, group_incidents FROM labels JOIN sizes USING (group_id)
