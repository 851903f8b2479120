-- Each day's ten counties with the most customers out.
WITH days AS (
    SELECT start_time::DATE AS start_date, county, count(*) AS outages, count(DISTINCT incident_id) AS incidents,
           sum(customers)::BIGINT AS customers
    FROM {{unplanned_outages}} WHERE county IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2
)
SELECT start_date,
       (row_number() OVER (PARTITION BY start_date ORDER BY customers DESC, outages DESC, county))::INT AS county_rank,
       county, outages, incidents, customers,
       customers / nullif(sum(customers) OVER (PARTITION BY start_date), 0) AS share
FROM days
QUALIFY county_rank <= 10
