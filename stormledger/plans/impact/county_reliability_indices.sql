-- Interruptions and minutes per customer served.
WITH served AS (
    SELECT upper(trim(county, ' ')) AS county, sum(customers_served)::BIGINT AS customers_served
    FROM postal_zones GROUP BY 1
), interrupted AS (
    SELECT upper(trim(county, ' ')) AS county, sum(customers)::BIGINT AS customers,
           sum(customers * date_diff('second', start_time, end_time)) / 60 AS minutes_out
    FROM {{unplanned_outages}} WHERE end_time > start_time GROUP BY 1
)
SELECT county, customers_served, coalesce(customers, 0) AS customers_interrupted,
       coalesce(minutes_out, 0) AS customer_minutes, customers_interrupted / nullif(customers_served, 0) AS saifi,
       customer_minutes / nullif(customers_served, 0) AS saidi,
       customer_minutes / nullif(customers_interrupted, 0) AS caidi
FROM served FULL JOIN interrupted USING (county)
WHERE county IS NOT NULL
