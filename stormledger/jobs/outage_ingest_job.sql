-- The stored outages after the features of the loadable responses are applied in landing order.
WITH polled AS (
    SELECT typed.*, landed_at, sent,
           {'x': if((feature ->> '$.geometry.x') IS NULL, NULL, coalesce(geometry_x, 'NaN')),
            'y': if((feature ->> '$.geometry.y') IS NULL, NULL, coalesce(geometry_y, 'NaN'))} AS geometry
    FROM {{feature_extract}} typed
    JOIN {{feed_features}} USING (response_id, feature_index)
    JOIN {{sent_attributes}} USING (response_id)
    JOIN (SELECT DISTINCT response_id, landed_at FROM outage_responses) USING (response_id)
    WHERE list_has_all(sent, ['StartDate', 'EstimatedRestoreDate', 'ImpactedCustomers'])
), records AS (
    SELECT * REPLACE (if('UtilityCompany' IN sent, utility_company, NULL) AS utility_company,
                      if('Cause' IN sent, cause, NULL) AS cause, if('County' IN sent, county, NULL) AS county,
                      if('OutageStatus' IN sent, status, NULL) AS status)
    FROM {{cleaned_features}}
    QUALIFY objectid IS NULL
         OR row_number() OVER (PARTITION BY objectid ORDER BY landed_at DESC, response_id DESC, feature_index DESC) = 1
)
SELECT * FROM {{upserted_outages}}
