-- The joined rows before a merge and an enrichment, against those after them.
WITH merged AS {{outage_stage_merge}}, enriched AS (
    WITH outage_data AS (FROM merged)
    SELECT * FROM weather_data UNION ALL BY NAME SELECT * FROM {{enriched_outages}}
), written AS {{joined_rows}}, expected AS (
    WITH outage_data AS (FROM merged), weather_data AS (FROM enriched) SELECT * FROM {{joined_rows}}
), tagged AS (
    SELECT county, 'written' AS tag FROM written
    UNION ALL SELECT county, 'expected' FROM expected
    UNION ALL SELECT county, 'null id' FROM written WHERE incident_id IS NULL
    UNION ALL SELECT county, 'missing' FROM (FROM expected EXCEPT ALL FROM written)
    UNION ALL SELECT county, 'stale' FROM (FROM written EXCEPT ALL FROM expected)
)
SELECT county,
       count(*) FILTER (tag = 'written') AS written_rows,
       count(*) FILTER (tag = 'expected') AS expected_rows,
       count(*) FILTER (tag = 'null id') AS null_id_rows,
       count(*) FILTER (tag = 'missing') AS missing_rows,
       count(*) FILTER (tag = 'stale') AS stale_rows,
       bool_and(tag IN ('written', 'expected')) AS passed
FROM tagged
GROUP BY county
