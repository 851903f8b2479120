-- Hits and false alarms of every cut of every measure.
WITH counts AS (
    SELECT measure, value, count(*) FILTER (outages > 0) AS positives, count(*) FILTER (outages = 0) AS negatives
    FROM {{grid_hour_outage_facts}}, {{measure_rows}} GROUP BY ALL
), cuts AS (
    SELECT measure, direction, value AS threshold,
           coalesce(sum(positives) OVER beyond, 0)::BIGINT AS hits,
           coalesce(sum(negatives) OVER beyond, 0)::BIGINT AS false_alarms,
           sum(positives) OVER whole AS all_positives, sum(negatives) OVER whole AS all_negatives
    FROM (SELECT *, unnest(['above', 'below']) AS direction FROM counts)
    WINDOW whole AS (PARTITION BY measure, direction),
           beyond AS (PARTITION BY measure, direction ORDER BY if(direction = 'above', -value, value) NULLS LAST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT measure, direction, threshold, hits, false_alarms, hits / nullif(all_positives, 0) AS hit_rate,
       false_alarms / nullif(all_negatives, 0) AS false_alarm_rate
FROM cuts
WHERE threshold IS NOT NULL
