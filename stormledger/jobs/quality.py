"""Data quality tests for the models and row-level validation of stored outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.jobs.ingest import read_stored_outages
from stormledger.operators.checks import (
    Unique,
    enforce_checks,
    find_duplicate_values,
    run_checks,
)
from stormledger.plans.warehouse import models
from stormledger.plans.warehouse.audits import with_rule_violations
from stormledger.sources.inputs import Inputs
from stormledger.sources.warehouse import Warehouse

TEST_RESULTS = "test_results"
UNIQUE_RESULTS = "unique_test_results"
VALID_OUTAGES = "valid_outages"
INVALID_OUTAGES = "invalid_outage_quarantine"


def check_models(warehouse: Warehouse) -> DataFrame:
    """Run all declared model tests and publish the results.

    Tests the stored joined table if it exists, otherwise the incident ids that its first build would produce.
    """
    outages = warehouse.outages().read()
    weather = warehouse.weather().read()
    joined = warehouse.joined()
    model_dfs = {
        models.OUTAGE_MODEL: models.stage_outages(outages),
        models.WEATHER_MODEL: models.stage_weather(weather),
        models.JOINED_MODEL: (
            joined.read()
            if joined.version
            else models.joined_incident_ids(outages, weather)
        ),
    }
    return warehouse.publish(TEST_RESULTS, run_checks(model_dfs, models.MODEL_CHECKS))


def gate_models(warehouse: Warehouse) -> None:
    """Test the three models for null incident ids, publish the results and raise if any test fails."""
    enforce_checks(check_models(warehouse))


def check_incidents_unique(warehouse: Warehouse) -> DataFrame:
    """Publish the uniqueness test result for staged outages and return the duplicate incident ids.

    This test is excluded from the quality gate because an incident can legitimately have multiple outages.
    """
    staged = models.stage_outages(warehouse.outages().read())
    check = Unique(models.OUTAGE_MODEL, "incident_id")
    warehouse.publish(UNIQUE_RESULTS, run_checks({check.model: staged}, [check]))
    return find_duplicate_values(staged, check.column)


def validate_outages(warehouse: Warehouse) -> DataFrame:
    """Split the stored outages into valid and quarantine tables and return the quarantined rows."""
    validated = with_rule_violations(read_stored_outages(warehouse))
    is_valid = F.size("rules") == 0
    warehouse.publish(VALID_OUTAGES, validated.filter(is_valid).drop("rules"))
    return warehouse.publish(INVALID_OUTAGES, validated.filter(~is_valid))


def warehouse_test_gate(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the tests that gate the daily build and return one row per model, even if a test fails."""
    return check_models(Warehouse.scratch(spark, inputs)).drop("column_name", "test")


def incident_unique_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the incident ids that occur in more than one staged outage."""
    return check_incidents_unique(Warehouse.scratch(spark, inputs))


def outage_row_validation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Validate the stored outages and return one row per rule violation."""
    invalid = validate_outages(Warehouse.scratch(spark, inputs))
    return invalid.select("objectid", "incident_id", F.explode("rules").alias("rule"))
