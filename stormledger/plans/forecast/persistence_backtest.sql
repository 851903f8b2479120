-- The errors of carrying every reading 1 to 24 hours ahead.
WITH series AS {{reading_values}}, errors AS (
    SELECT measure, lead_hours, abs(origin.carried - later.value) AS off_by
    FROM (SELECT *, unnest(range(1, 25)) AS lead_hours FROM series) origin
    JOIN series later USING (latitude, longitude, measure)
    WHERE later.observed_at = origin.observed_at + to_hours(lead_hours)
)
SELECT measure, lead_hours::INT AS lead_hours, count(off_by) AS pairs, avg(off_by) AS mae,
       sqrt(avg(off_by * off_by)) AS rmse
FROM (SELECT measure, unnest(range(1, 25)) AS lead_hours FROM {{measure_names}})
LEFT JOIN errors USING (measure, lead_hours)
GROUP BY ALL
