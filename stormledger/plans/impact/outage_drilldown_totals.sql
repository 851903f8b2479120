-- Totals for every subset of county, utility and cause.
SELECT concat_ws(',', if(grouping(county) = 0, 'county', NULL),
                 if(grouping(utility_company) = 0, 'utility_company', NULL),
                 if(grouping(cause) = 0, 'cause', NULL)) AS grouped_by,
       county, utility_company, cause, count(*) AS outages, count(DISTINCT incident_id) AS incidents,
       sum(customers)::BIGINT AS customers, max(customers) AS max_customers
FROM {{unplanned_outages}}
GROUP BY CUBE (county, utility_company, cause)
HAVING count(*) > 0
