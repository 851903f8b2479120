-- The outage staging model.
SELECT incident_id, start_time, county, latitude, longitude, utility_company, customers_affected, outage_type, status
FROM {{unplanned_outages}}
