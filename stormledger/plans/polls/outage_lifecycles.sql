-- Each outage's life in the polls.
WITH polls AS {{polls}}, lives AS (
    SELECT objectid, min(polled_at) AS first_seen, max(polled_at) AS last_seen, count(*) AS sightings,
           max(customers) AS peak_customers, first(polled_at ORDER BY customers DESC, polled_at) AS peak_at,
           coalesce(last(outagestatus ORDER BY polled_at), 'Unknown') AS last_status
    FROM {{sightings}} GROUP BY objectid
)
SELECT objectid, first_seen, last_seen, sightings,
       (SELECT count(*) FROM polls during WHERE during.polled_at BETWEEN first_seen AND last_seen) - sightings
           AS absences,
       next_poll AS cleared_at, date_diff('second', first_seen, next_poll) AS listed_seconds,
       peak_customers, peak_at, last_status
FROM lives JOIN polls ON polled_at = last_seen
