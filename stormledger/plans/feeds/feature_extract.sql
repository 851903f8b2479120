-- One typed record per feature. DuckDB rewrites a number such as 12.70, so spelling is tested apart.
SELECT response_id, feature_index,
       try_cast((feature -> '$.attributes.OBJECTID')::VARCHAR AS BIGINT) AS objectid,
       feature ->> '$.attributes.IncidentId' AS incidentid,
       feature ->> '$.attributes.UtilityCompany' AS utilitycompany,
       try_cast((feature -> '$.attributes.StartDate')::VARCHAR AS BIGINT) AS startdate,
       try_cast((feature -> '$.attributes.EstimatedRestoreDate')::VARCHAR AS BIGINT) AS estimatedrestoredate,
       feature ->> '$.attributes.Cause' AS cause,
       feature ->> '$.attributes.ImpactedCustomers' AS impactedcustomers,
       feature ->> '$.attributes.County' AS county,
       feature ->> '$.attributes.OutageStatus' AS outagestatus,
       feature ->> '$.attributes.OutageType' AS outagetype,
       try_cast((feature -> '$.attributes.x')::VARCHAR AS DOUBLE) AS x,
       try_cast((feature -> '$.attributes.y')::VARCHAR AS DOUBLE) AS y,
       try_cast((feature -> '$.geometry.x')::VARCHAR AS DOUBLE) AS geometry_x,
       try_cast((feature -> '$.geometry.y')::VARCHAR AS DOUBLE) AS geometry_y
FROM {{feed_features}}
