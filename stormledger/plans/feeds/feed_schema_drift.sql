-- The attribute names and JSON types that each feed sends.
WITH sent AS (SELECT *, unnest(json_keys(feature, '$.attributes')) AS attribute FROM {{feed_features}})
SELECT feed_id, attribute,
       CASE json_type(feature, '$.attributes."' || attribute || '"')
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS features, count(DISTINCT response_id) AS responses,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
       attribute IN ('OBJECTID', 'IncidentId', 'UtilityCompany', 'StartDate', 'EstimatedRestoreDate', 'Cause',
                     'ImpactedCustomers', 'County', 'OutageStatus', 'OutageType', 'x', 'y') AS mapped
FROM sent
GROUP BY ALL
