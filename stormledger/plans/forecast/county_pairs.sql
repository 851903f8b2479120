-- The joined rows that have a county and a start, one per measure.
SELECT county, start_time, date_trunc('hour', start_time) AS start_hour, incident_id, measure, value
FROM {{joined_rows}}, {{measure_rows}}
WHERE county IS NOT NULL AND start_time IS NOT NULL
