-- Each measure of the counties' hourly series against the outages that began in the hour.
WITH pairs AS (SELECT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM {{county_pairs}}), starts AS (
    SELECT county, date_trunc('hour', start_time) AS ds, count(*) AS n FROM {{unplanned_outages}} GROUP BY ALL
), series AS (
    SELECT county, measure, value, if(value IS NULL, NULL, coalesce(n, 0)) AS outages
    FROM {{resampled_pairs}} LEFT JOIN starts USING (county, ds)
), with_pooled AS (
    SELECT * FROM series
    UNION ALL SELECT NULL, measure, value, outages FROM {{measure_names}} LEFT JOIN series USING (measure)
)
SELECT county, measure, count(value) AS hours,
       if(min(value) < max(value) AND min(outages) < max(outages), corr(value, outages), NULL) AS correlation
FROM with_pooled
GROUP BY ALL
