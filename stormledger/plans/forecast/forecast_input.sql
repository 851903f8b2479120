-- The joined rows that have a start, as the forecast sees them.
SELECT start_time AS ds, county, COLUMNS('_(c|kph|mm|pct|hpa)$') FROM {{joined_rows}} WHERE start_time IS NOT NULL
