-- Counts per column of both stored tables, with values compared as text.
WITH declared AS (
    SELECT 'outage_data' AS table_name, column_name, column_type FROM (DESCRIBE outage_data)
    UNION ALL SELECT 'weather_data', column_name, column_type FROM (DESCRIBE weather_data)
), cells AS (
    SELECT 'outage_data' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM outage_data) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather_data', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM weather_data) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), frequencies AS (
    SELECT table_name, column_name, count(cells.table_name) AS n,
           CASE WHEN column_type <> 'DOUBLE' THEN cell WHEN cell = '-0.0' THEN '0.0'
                WHEN cell NOT IN ('nan', '-nan') THEN cell END AS value
    FROM declared LEFT JOIN cells USING (table_name, column_name) GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS total_rows, sum(if(value IS NULL, n, 0))::BIGINT AS null_rows,
       sum(if(value IN ('Unknown', ''), n, 0))::BIGINT AS placeholder_rows, count(value) AS distinct_values,
       max(if(value IS NULL, 0, n)) AS top_value_rows
FROM frequencies
GROUP BY ALL
