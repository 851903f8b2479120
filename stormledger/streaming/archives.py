"""Incremental archive loads that stream only the files that have landed since the previous run.

The loads are idempotent and independent of batch boundaries, so replays need no special handling.
"""

from pyspark.sql.streaming import StreamingQuery

from stormledger.jobs import archives
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    load_each_batch,
    read_stream,
)


def start_weather_load(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert newly landed archive rows into the table of validated readings."""
    hourly = read_stream(warehouse, "weather_hourly", pace)
    return load_each_batch(
        hourly, warehouse, archives.READINGS, pace, archives.load_hourly_weather
    )


def start_outlook_load(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert newly landed outlooks into the table of the provider's latest forecasts."""
    outlooks = read_stream(warehouse, "weather_outlooks", pace)
    return load_each_batch(
        outlooks, warehouse, archives.OUTLOOKS, pace, archives.load_outlooks
    )


def start_version_history(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge newly landed polls into the outage version history."""
    features = read_stream(warehouse, "outage_features", pace)
    return load_each_batch(
        features, warehouse, archives.VERSIONS, pace, archives.update_version_history
    )
