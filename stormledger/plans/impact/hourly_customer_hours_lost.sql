-- Every outage spread over the clock hours in which it is open.
WITH open_hours AS (
    SELECT *, unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour_start
    FROM {{unplanned_outages}} WHERE end_time > start_time
)
SELECT coalesce(county, 'Unknown') AS county, hour_start, count(*) AS open_outages,
       sum(customers * date_diff('second', greatest(start_time, hour_start),
                                 least(end_time, hour_start + INTERVAL 1 HOUR))) / 3600 AS customer_hours
FROM open_hours
GROUP BY 1, 2
