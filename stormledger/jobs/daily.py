"""End-to-end daily pipeline from raw feed responses to the county risk forecast."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stormledger.jobs.enrich import EnrichmentReport, enrich_outages
from stormledger.jobs.forecast import COUNTY_FORECASTS, publish_county_forecast
from stormledger.jobs.ingest import LoadReport, load_responses
from stormledger.jobs.models import build_gated
from stormledger.operators.checks import DataQualityError
from stormledger.sources.inputs import Inputs
from stormledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyReport:
    """Per-stage results of a daily run. ``failed_tests`` is empty if the models passed their tests."""

    ingest: LoadReport
    enrichment: EnrichmentReport
    failed_tests: str


def refresh_daily(warehouse: Warehouse) -> DailyReport:
    """Run ingestion, enrichment, model build, data tests and forecast in order.

    A write failure raises and aborts the remaining stages. Failed data tests are reported but don't
    block the forecast. Every stage is idempotent, so an interrupted job can safely be rerun.
    """
    ingest_report = load_responses(warehouse)
    enrichment_report = enrich_outages(warehouse)
    failed_tests = ""
    try:
        build_gated(warehouse)
    except DataQualityError as error:
        failed_tests = str(error)
        logger.warning("data tests failed: %s", failed_tests)
    publish_county_forecast(warehouse)
    return DailyReport(ingest_report, enrichment_report, failed_tests)


def daily_refresh_job(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the full pipeline from the raw responses and return the county forecast."""
    warehouse = Warehouse.scratch(spark, inputs)
    refresh_daily(warehouse)
    return warehouse.table(COUNTY_FORECASTS).read()
