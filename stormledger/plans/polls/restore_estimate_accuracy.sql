-- Each utility's first estimates against the times at which its outages cleared.
WITH lives AS (
    SELECT max(polled_at) AS polled_at, coalesce(last(utilitycompany ORDER BY polled_at), 'Unknown') AS utility_company,
           first(estimatedrestoredate ORDER BY polled_at) FILTER (estimatedrestoredate IS NOT NULL) AS estimate
    FROM {{sightings}} GROUP BY objectid
), errors AS (
    SELECT utility_company, epoch(next_poll) - floor(estimate / 1000) AS late_by
    FROM lives JOIN {{polls}} USING (polled_at) WHERE next_poll IS NOT NULL
)
SELECT utility_company, count(*) AS cleared, count(late_by) AS estimated, count(*) FILTER (late_by <= 0) AS on_time,
       avg(abs(late_by)) AS mean_abs_error_seconds, median(late_by) AS median_error_seconds
FROM errors
GROUP BY utility_company
