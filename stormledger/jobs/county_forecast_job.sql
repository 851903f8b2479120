-- Each county's last values, carried 24 hours ahead and flagged.
WITH counties AS (
    SELECT county, last_hour, unnest({{measure_columns}})
    FROM (SELECT *, carried_value AS value FROM {{county_last_observation}}) GROUP BY county, last_hour
)
SELECT strftime(last_hour + to_hours(unnest(range(1, 25))), '%Y-%m-%d %H:%M:%S') AS ds, * EXCLUDE (last_hour),
       {{at_risk}} AS forecast_outage
FROM counties
