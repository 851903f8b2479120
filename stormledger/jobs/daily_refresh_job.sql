-- The county forecast on the tables that ingest and enrichment leave.
WITH ingested AS {{outage_ingest_job}}, enriched AS (
    WITH outage_data AS (FROM ingested)
    SELECT * FROM weather_data UNION ALL BY NAME SELECT * FROM {{enriched_outages}}
)
SELECT * FROM (
    WITH outage_data AS (FROM ingested), weather_data AS (FROM enriched) SELECT * FROM {{county_forecast_job}}
)
