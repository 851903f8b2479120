-- Each incident's newest outage row and newest weather.
WITH incidents AS (
    SELECT incident_id, count(*) OVER (PARTITION BY incident_id) AS outage_rows, start_time, county, utility_company,
           customers_affected, latitude, longitude
    FROM {{unplanned_outages}} WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY objectid DESC, start_time DESC, county DESC,
                               utility_company DESC, customers_affected DESC, latitude DESC, longitude DESC) = 1
), weather AS (
    SELECT incident_id, enriched_at, COLUMNS('_(c|kph|mm|pct|hpa)$') FROM {{weather_without_nan}}
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY enriched_at DESC, temperature_c DESC,
                               windspeed_kph DESC, precip_mm DESC, apparent_temp_c DESC, humidity_pct DESC,
                               pressure_hpa DESC) = 1
)
SELECT * FROM incidents LEFT JOIN weather USING (incident_id)
