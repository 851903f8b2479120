-- Each incident's rows on either side of the join.
WITH counts AS (
    SELECT incident_id, coalesce(outages.n, 0) AS outage_rows, coalesce(weather.n, 0) AS weather_rows
    FROM (SELECT incident_id, count(*) AS n FROM {{unplanned_outages}} GROUP BY ALL) outages
    FULL JOIN (SELECT incident_id, count(*) AS n FROM weather_data GROUP BY ALL) weather USING (incident_id)
)
SELECT *, outage_rows * greatest(weather_rows, 1) AS joined_rows,
       CASE WHEN weather_rows = 0 THEN 'no_weather'
            WHEN outage_rows = 0 AND incident_id IN (SELECT incident_id FROM outage_data) THEN 'filtered_outage'
            WHEN outage_rows = 0 THEN 'orphan_weather'
            WHEN outage_rows = 1 AND weather_rows = 1 THEN 'one_to_one'
            ELSE 'fan_out' END AS finding
FROM counts
WHERE incident_id IS NOT NULL
