-- What each batch row would do to the stored table.
WITH staged AS {{staged_batch}}, differences AS (
    SELECT s.objectid, unnest([
        if(s.cause IS DISTINCT FROM t.cause, 'cause', NULL),
        if(s.county IS DISTINCT FROM t.county, 'county', NULL),
        if(s.customers_affected IS DISTINCT FROM t.customers_affected, 'customers_affected', NULL),
        if(s.end_time IS DISTINCT FROM t.end_time, 'end_time', NULL),
        if(s.incident_id IS DISTINCT FROM t.incident_id, 'incident_id', NULL),
        if(s.latitude IS DISTINCT FROM t.latitude, 'latitude', NULL),
        if(s.longitude IS DISTINCT FROM t.longitude, 'longitude', NULL),
        if(s.outage_type IS DISTINCT FROM t.outage_type, 'outage_type', NULL),
        if(s.start_time IS DISTINCT FROM t.start_time, 'start_time', NULL),
        if(s.status IS DISTINCT FROM t.status, 'status', NULL),
        if(s.utility_company IS DISTINCT FROM t.utility_company, 'utility_company', NULL)]) AS name
    FROM staged s JOIN outage_data t USING (objectid) WHERE batch_rows = 1
), changes AS (
    SELECT objectid, string_agg(DISTINCT name, ',' ORDER BY name) AS changed FROM differences GROUP BY objectid
)
SELECT objectid,
       CASE WHEN stored_rows = 0 THEN 'insert' WHEN batch_rows > 1 THEN 'ambiguous'
            WHEN changed IS NULL THEN 'unchanged' ELSE 'update' END AS action,
       stored_rows, coalesce(changed, '') AS changed_columns
FROM staged LEFT JOIN changes USING (objectid)
