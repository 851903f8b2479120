-- Forecast hours per county and overall, and the counties' ranks.
WITH totals AS (
    SELECT county, count(*) AS forecast_hours, count(*) FILTER (forecast_outage) AS outage_hours,
           count(*) FILTER (wind) AS wind_hours, count(*) FILTER (precip) AS precip_hours,
           count(*) FILTER (temperature) AS temperature_hours, count(*) FILTER (humidity) AS humidity_hours,
           count(*) FILTER (pressure) AS pressure_hours
    FROM (SELECT *, unnest({{rule_outcomes}}) FROM {{county_forecast_job}})
    GROUP BY ROLLUP (county)
)
SELECT *, if(county IS NULL, NULL, rank() OVER (
           PARTITION BY county IS NULL
           ORDER BY wind_hours + precip_hours + temperature_hours + humidity_hours + pressure_hours DESC
       )) AS county_rank
FROM totals
