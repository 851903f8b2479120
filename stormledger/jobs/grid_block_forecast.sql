-- Each grid point's last values, carried 24 hours ahead and flagged.
WITH picks AS (
    SELECT latitude, longitude, observed_at, measure, carried AS value FROM {{reading_values}}
    QUALIFY observed_at = max(observed_at) OVER (PARTITION BY latitude, longitude)
), points AS (
    SELECT latitude, longitude, observed_at, unnest({{measure_columns}})
    FROM picks GROUP BY latitude, longitude, observed_at
)
SELECT latitude, longitude, observed_at + to_hours(unnest(range(1, 25))) AS ds, COLUMNS('_(c|kph|mm|pct|hpa)$'),
       {{at_risk}} AS forecast_outage
FROM points
