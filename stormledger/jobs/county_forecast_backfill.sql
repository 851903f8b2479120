-- The forecast of every past run, each from all the pairs before its date.
WITH pairs AS {{county_pairs}}, runs AS (
    SELECT county,
           unnest(generate_series(min(start_time)::DATE + 1, max(start_time)::DATE + 1, INTERVAL 1 DAY))::DATE
               AS run_date
    FROM pairs GROUP BY county
), picks AS (
    SELECT county, run_date, measure, max(start_hour) + INTERVAL 1 HOUR AS first_ds,
           first(value ORDER BY start_hour DESC, start_time, incident_id, value) FILTER (value IS NOT NULL) AS value
    FROM runs JOIN pairs USING (county) WHERE start_time < run_date GROUP BY county, run_date, measure
), forecasts AS (
    SELECT county, run_date, first_ds, unnest({{measure_columns}}) FROM picks GROUP BY county, run_date, first_ds
)
SELECT *, {{at_risk}} AS forecast_outage,
       (SELECT count(*) FROM {{unplanned_outages}} outage
        WHERE outage.county = forecasts.county AND start_time::DATE = run_date) AS actual_outages
FROM forecasts
