-- The readings up to the latest outage start, with their outages and risk flag.
SELECT * EXCLUDE (reading_id), {{at_risk}} AS at_risk
FROM {{reading_outages}}
WHERE observed_at <= (SELECT max(start_time) FROM {{unplanned_outages}})
