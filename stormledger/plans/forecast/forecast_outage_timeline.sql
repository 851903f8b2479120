-- Counties covered and flagged in each forecast hour.
SELECT *, (sum(flagged_counties) OVER (ORDER BY ds))::BIGINT AS cumulative_outage_hours
FROM (
    SELECT ds::TIMESTAMP AS ds, count(*) AS counties, count(*) FILTER (forecast_outage) AS flagged_counties
    FROM {{county_forecast_job}} GROUP BY ALL
)
