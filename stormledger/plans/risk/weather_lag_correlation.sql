-- Each measure against the outages at the same point 0 to 24 hours later.
WITH facts AS {{grid_hour_outage_facts}}, paired AS (
    SELECT measure, lag_hours, value, later.outages
    FROM (SELECT *, unnest(range(25)) AS lag_hours FROM facts, {{measure_rows}}) earlier
    JOIN facts later USING (latitude, longitude)
    WHERE later.observed_at = earlier.observed_at + to_hours(lag_hours) AND value IS NOT NULL
)
SELECT measure, lag_hours::INT AS lag_hours, count(value) AS pairs,
       if(min(value) < max(value) AND min(outages) < max(outages), corr(value, outages), NULL) AS correlation
FROM (SELECT measure, unnest(range(25)) AS lag_hours FROM {{measure_names}})
LEFT JOIN paired USING (measure, lag_hours)
GROUP BY ALL
