-- Incident ids of more than one staged outage.
SELECT * FROM (SELECT incident_id AS unique_field, count(incident_id) AS n_records FROM {{staging_outages}} GROUP BY 1)
WHERE n_records > 1
