-- Every sanity rule that a stored outage breaks.
WITH judged AS (
    SELECT objectid, incident_id, unnest([
        if(objectid IS NULL, 'null_objectid', NULL),
        if(same_id > 1, 'repeated_objectid', NULL),
        if(incident_id IS NULL, 'null_incident_id', NULL),
        if(start_time IS NULL, 'null_start_time', NULL),
        if(end_time < start_time, 'ends_before_start', NULL),
        if(regexp_full_match(customers_affected, '[0-9]{1,9}'), NULL, 'bad_customers'),
        if(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0), NULL, 'bad_location')
    ]) AS rule
    FROM (SELECT *, count(objectid) OVER (PARTITION BY objectid) AS same_id FROM outage_data)
)
SELECT * FROM judged WHERE rule IS NOT NULL
