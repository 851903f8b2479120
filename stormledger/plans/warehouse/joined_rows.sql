-- Each unplanned outage with every weather row of its incident.
SELECT outage.*, COLUMNS('_(c|kph|mm|pct|hpa)$')
FROM (
    SELECT incident_id, latitude, longitude, outage_type, start_time, county, utility_company, customers_affected
    FROM {{unplanned_outages}}
) outage LEFT JOIN {{weather_without_nan}} weather USING (incident_id)
