-- The difference between full builds of the joined table after and before the merge.
WITH merged AS {{outage_stage_merge}}, builds AS (
    SELECT *, -1 AS copies FROM {{joined_rows}}
    UNION ALL SELECT *, 1 FROM (WITH outage_data AS (FROM merged) SELECT * FROM {{joined_rows}})
)
SELECT * EXCLUDE (copies), sum(copies)::BIGINT AS delta FROM builds GROUP BY ALL HAVING delta <> 0
