-- Null incident ids in the three models.
WITH counts AS (
    SELECT 'stg_outage_data' AS model, count(*) AS checked_rows, count(incident_id) AS ids FROM {{staging_outages}}
    UNION ALL SELECT 'stg_weather_data', count(*), count(incident_id) FROM {{staging_weather}}
    UNION ALL SELECT 'int_outage_weather_joined', count(*), count(incident_id) FROM {{joined_rows}}
)
SELECT model, checked_rows, checked_rows - ids AS failures, ids < checked_rows AS should_warn,
       ids < checked_rows AS should_error, bool_and(ids = checked_rows) OVER () AS gate_passed
FROM counts
