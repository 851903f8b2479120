-- Each utility's peaks, found by counting what is open at each of its start times.
WITH spans AS (
    SELECT coalesce(utility_company, 'Unknown') AS utility_company, start_time, end_time, customers
    FROM {{unplanned_outages}} WHERE end_time > start_time
), levels AS (
    SELECT utility_company, instant, count(*) AS outages, sum(customers)::BIGINT AS customers
    FROM (SELECT DISTINCT utility_company, start_time AS instant FROM spans) JOIN spans USING (utility_company)
    WHERE start_time <= instant AND instant < end_time GROUP BY 1, 2
)
SELECT utility_company, max(outages) AS peak_outages, first(instant ORDER BY outages DESC, instant) AS peak_outages_at,
       max(customers) AS peak_customers, first(instant ORDER BY customers DESC, instant) AS peak_customers_at
FROM levels
GROUP BY utility_company
