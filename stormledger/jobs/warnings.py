"""Write daily early warnings to an outbox table. This module does not send them."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stormledger.plans.risk.warnings import build_county_warnings
from stormledger.sources.inputs import Inputs
from stormledger.sources.warehouse import Warehouse

WARNING_OUTBOX = "early_warning_outbox"


def publish_warnings(warehouse: Warehouse, dates: Collection[date] = ()) -> DataFrame:
    """Publish each county's zones and customers at risk in the next 24 hours, for ``dates`` (default: all dates)."""
    outlooks = warehouse.input("weather_outlooks")
    zones = warehouse.input("postal_zones")
    warnings = build_county_warnings(outlooks, zones, warehouse.outages().read())
    return warehouse.publish_dates(WARNING_OUTBOX, warnings, "run_at", dates)


def early_warning_job(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish and return daily county warnings based on the provider's forecasts."""
    return publish_warnings(Warehouse.scratch(spark, inputs))
