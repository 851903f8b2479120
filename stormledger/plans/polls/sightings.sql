-- What each poll says of each outage.
SELECT *, {{lenient_customers}} AS customers
FROM outage_features
WHERE objectid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY objectid, polled_at ORDER BY feature_id DESC) = 1
