-- Each rule's confusion matrix in the same hour and 24 hours ahead.
WITH facts AS (SELECT *, unnest({{rule_outcomes}}) FROM {{grid_hour_outage_facts}}), cases AS (
    SELECT lead_hours, later.outages > 0 AS positive,
           MAP {'wind': e.wind, 'precip': e.precip, 'temperature': e.temperature, 'humidity': e.humidity,
                'pressure': e.pressure, 'any': e.at_risk} AS fired
    FROM (SELECT *, unnest([0, 24]) AS lead_hours FROM facts) e JOIN facts later USING (latitude, longitude)
    WHERE later.observed_at = e.observed_at + to_hours(lead_hours)
), rules AS (
    SELECT unnest(['wind', 'precip', 'temperature', 'humidity', 'pressure', 'any']) AS rule, lead_hours
    FROM (VALUES (0), (24)) leads(lead_hours)
), matrices AS (
    SELECT rule, lead_hours, count(*) FILTER (fired[rule] AND positive) AS hits,
           count(*) FILTER (fired[rule] AND NOT positive) AS false_alarms,
           count(*) FILTER (NOT fired[rule] AND positive) AS misses,
           count(*) FILTER (NOT fired[rule] AND NOT positive) AS quiet
    FROM rules LEFT JOIN cases USING (lead_hours) GROUP BY ALL
)
SELECT *, hits / nullif(hits + false_alarms, 0) AS rule_precision, hits / nullif(hits + misses, 0) AS rule_recall
FROM matrices
