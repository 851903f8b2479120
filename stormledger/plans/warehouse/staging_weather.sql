-- The weather staging model.
SELECT incident_id, latitude, longitude, COLUMNS('_(c|kph|mm|pct|hpa)$') FROM {{weather_without_nan}}
