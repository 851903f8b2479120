"""Power-outage and weather analytics on Spark: ingestion, warehouse models, forecasts and reports."""
