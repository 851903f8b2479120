-- Hours and outages per band of each measure.
SELECT measure, floor(value / width) * width AS band_start, count(*) AS hours,
       count(*) FILTER (outages > 0) AS outage_hours, sum(outages)::BIGINT AS outages,
       count(*) FILTER (outages > 0) / count(*) AS outage_rate
FROM (SELECT *, if(measure = 'precip_mm', 0.5, 5) AS width FROM {{grid_hour_outage_facts}}, {{measure_rows}})
GROUP BY measure, band_start
