-- The newest outlook entry of each point and valid time, flagged.
SELECT * EXCLUDE (i), {{at_risk}} AS forecast_outage
FROM {{outlook_entries}}
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, ds ORDER BY issued_at DESC, outlook_id DESC, i DESC) = 1
