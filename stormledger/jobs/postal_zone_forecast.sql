-- Each zone's last values, carried 24 hours ahead and flagged.
WITH pairs AS (
    SELECT zone_id, outage.start_time, date_trunc('hour', outage.start_time) AS start_hour, incident_id, measure, value
    FROM {{zoned_outages}} outage LEFT JOIN {{weather_without_nan}} USING (incident_id), {{measure_rows}}
    WHERE outage_type <> 'Planned' AND zone_id IS NOT NULL AND outage.start_time IS NOT NULL
), picks AS (
    SELECT zone_id, measure, max(start_hour) AS last_hour,
           first(value ORDER BY start_hour DESC, start_time, incident_id, value) FILTER (value IS NOT NULL) AS value
    FROM pairs GROUP BY zone_id, measure
), zones AS (SELECT zone_id, last_hour, unnest({{measure_columns}}) FROM picks GROUP BY zone_id, last_hour)
SELECT zone_id, last_hour + to_hours(unnest(range(1, 25))) AS ds, COLUMNS('_(c|kph|mm|pct|hpa)$'),
       {{at_risk}} AS forecast_outage
FROM zones
