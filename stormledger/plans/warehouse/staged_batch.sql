-- The cleaned batch with the stored table's types, and how often each side has a row's objectid.
WITH staged AS (
    SELECT objectid, incident_id, utility_company,
           CASE WHEN try_cast(start_time AS TIMESTAMP)::VARCHAR = start_time AND length(start_time) = 19
                THEN start_time::TIMESTAMP END AS start_time,
           CASE WHEN try_cast(end_time AS TIMESTAMP)::VARCHAR = end_time AND length(end_time) = 19
                THEN end_time::TIMESTAMP END AS end_time,
           cause, customers_affected::VARCHAR AS customers_affected, county, status, outage_type, latitude, longitude
    FROM outage_batch
)
SELECT *, count(*) OVER (PARTITION BY objectid) AS batch_rows,
       (SELECT count(*) FROM outage_data WHERE outage_data.objectid = staged.objectid) AS stored_rows
FROM staged
