-- Each outage with the weather that came within two days of its start.
SELECT o.objectid, o.incident_id, o.start_time, o.county, enriched_at, COLUMNS('_(c|kph|mm|pct|hpa)$')
FROM {{unplanned_outages}} o LEFT JOIN {{weather_without_nan}} w
  ON w.incident_id = o.incident_id AND enriched_at BETWEEN o.start_time AND o.start_time + INTERVAL 48 HOUR
WHERE o.start_time IS NOT NULL
