-- The outages that analysts count, with their customers as a number.
SELECT *, {{stored_customers}} AS customers FROM outage_data WHERE outage_type <> 'Planned'
