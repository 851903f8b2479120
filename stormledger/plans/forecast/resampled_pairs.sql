-- A table called pairs, resampled to every hour of each county and filled forward.
WITH hours AS (
    SELECT county, measure, start_hour AS ds, count(*) AS joined_rows,
           first(value ORDER BY start_time, incident_id, value) FILTER (value IS NOT NULL) AS own_value
    FROM pairs GROUP BY ALL
), calendar AS (
    SELECT county, measure, unnest(generate_series(min(ds), max(ds), INTERVAL 1 HOUR)) AS ds
    FROM hours GROUP BY county, measure
)
SELECT county, measure, ds, coalesce(joined_rows, 0) AS joined_rows,
       last_value(own_value IGNORE NULLS) OVER (PARTITION BY county, measure ORDER BY ds) AS value
FROM calendar LEFT JOIN hours USING (county, measure, ds)
