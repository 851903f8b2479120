-- The stored outages after a table called records, with at most one row per objectid, is written over them.
SELECT * FROM outage_data ANTI JOIN records USING (objectid)
UNION ALL
SELECT objectid, r.incident_id, r.utility_company, r.start_time, r.end_time, r.cause, r.customers_affected::VARCHAR,
       r.county, r.status, r.outage_type, r.latitude, r.longitude
FROM records r LEFT JOIN outage_data USING (objectid)
