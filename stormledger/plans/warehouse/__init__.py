"""The warehouse models: staging, the outage-weather join, and audits of both."""
