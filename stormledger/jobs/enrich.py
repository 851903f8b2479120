"""Incrementally enrich outages with the weather at their location and start time."""

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.clock import from_epoch_seconds
from stormledger.plans.weather.lookups import (
    find_pending_outages,
    lookup_weather_at_start,
)
from stormledger.sources.inputs import Inputs
from stormledger.sources.scratch import materialize_and_count
from stormledger.sources.warehouse import Warehouse

WEATHER_SOURCE = "hourly_archive"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EnrichmentReport:
    """Counts of enriched outages and outages with no matching reading, plus the appended rows."""

    enriched: int
    still_pending: int
    new_rows: DataFrame = field(repr=False, compare=False)


def enrich_outages(warehouse: Warehouse) -> EnrichmentReport:
    """Look up weather for stored outages that have none and append it to the weather table.

    Pending outages are derived from the weather table itself, so reruns and restarts are idempotent.
    Outages whose start hour is missing from the archive stay pending for the next run.
    """
    weather = warehouse.weather(create=True)
    pending, pending_count = materialize_and_count(
        find_pending_outages(warehouse.outages().read(), weather.read()), "pending"
    )
    audit_columns = {
        "weather_source": F.lit(WEATHER_SOURCE),
        "enriched_at": from_epoch_seconds(str(int(time.time()))),
    }
    matched = lookup_weather_at_start(pending, warehouse.input("weather_hourly"))
    new_rows, enriched_count = weather.append(matched.withColumns(audit_columns))
    logger.info(
        "enriched %d outages, %d stay pending",
        enriched_count,
        pending_count - enriched_count,
    )
    return EnrichmentReport(enriched_count, pending_count - enriched_count, new_rows)


def weather_enrichment_job(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Enrich the stored outages that lack weather and return the appended weather rows."""
    return enrich_outages(Warehouse.scratch(spark, inputs)).new_rows
