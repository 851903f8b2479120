"""Reconcile the stored joined table against its sources, independently of any build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.jobs.enrich import enrich_outages
from stormledger.jobs.ingest import merge_batch
from stormledger.jobs.models import rebuild_models
from stormledger.operators.checks import DataQualityError
from stormledger.operators.series import estimate_task_count
from stormledger.plans.warehouse import models
from stormledger.plans.warehouse.batches import compute_joined_deltas
from stormledger.sources.inputs import Inputs
from stormledger.sources.scratch import materialize
from stormledger.sources.warehouse import Warehouse

AUDIT_RESULTS = "joined_audit_results"

# An incident whose written plus expected row count exceeds this is treated as skewed and spread across tasks.
SKEW_THRESHOLD_ROWS = 200_000


def _find_skewed_incidents(
    actual: DataFrame, outages: DataFrame, weather: DataFrame, skew_threshold: int
) -> DataFrame:
    """Return the incident ids, including null, with over ``skew_threshold`` rows to compare, as ``crowded_id``."""
    ids_df = (
        actual.selectExpr("incident_id AS crowded_id", "'written' AS side")
        .union(outages.selectExpr("incident_id", "'outage'"))
        .union(weather.selectExpr("incident_id", "'weather'"))
    )
    skewed_ids = (
        ids_df.groupBy("crowded_id")
        .agg(
            *(
                F.expr(f"count_if(side = '{side}') AS {side}_rows")
                for side in ("written", "outage", "weather")
            )
        )
        .filter(
            f"written_rows + greatest(outage_rows, 1D) * greatest(weather_rows, 1D) > {skew_threshold}"
        )
    )
    return materialize(skewed_ids.select("crowded_id"), "crowded-incidents")


def _count_row_occurrences(
    actual: DataFrame, outages: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return each distinct joined row with its ``written`` count and the count ``expected`` from the staged sources.

    Duplicate source rows are pre-aggregated into counts, so only distinct rows are joined.
    """
    outage_counts = outages.groupBy(*models.JOINED_OUTAGE_COLUMNS).agg(
        F.count("*").alias("delta")
    )
    expected = compute_joined_deltas(outage_counts, weather).withColumnRenamed(
        "delta", "expected"
    )
    return (
        actual.withColumns({"written": F.lit(1), "expected": F.lit(0)})
        .unionByName(expected.withColumn("written", F.lit(0)))
        .groupBy(*actual.columns)
        .agg(*sql("sum(written) AS written", "sum(expected) AS expected"))
    )


def compare_joined(
    actual: DataFrame,
    outages: DataFrame,
    weather: DataFrame,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Compare the stored joined rows with those a rebuild would produce; return counts and differences per county.

    All three tables are co-partitioned by incident, so expected rows are computed in the same task as the written
    ones and need no further shuffle. Only rows of skewed incidents are spread across tasks for comparison.
    """
    dfs = actual, models.stage_outages(outages), models.stage_weather(weather)
    skewed_ids = _find_skewed_incidents(*dfs, skew_threshold)
    num_tasks = estimate_task_count(*dfs)
    is_skewed = F.col("incident_id").eqNullSafe(F.col("crowded_id"))
    non_skewed_dfs = (
        df.join(skewed_ids, is_skewed, "left_anti").repartition(
            num_tasks, "incident_id"
        )
        for df in dfs
    )
    skewed_dfs = (df.join(skewed_ids, is_skewed, "left_semi") for df in dfs)
    return (
        _count_row_occurrences(*non_skewed_dfs)
        .union(_count_row_occurrences(*skewed_dfs))
        .groupBy("county")
        .agg(
            *sql(
                "sum(written) AS written_rows",
                "sum(expected) AS expected_rows",
                "sum(IF(incident_id IS NULL, written, 0)) AS null_id_rows",
                "sum(greatest(expected - written, 0)) AS missing_rows",
                "sum(greatest(written - expected, 0)) AS stale_rows",
            )
        )
        .selectExpr("*", "null_id_rows + missing_rows + stale_rows = 0 AS passed")
    )


def audit_joined(warehouse: Warehouse) -> DataFrame:
    """Write and return audit results for the current joined table. Raises if the table or a source is missing."""
    results = compare_joined(
        warehouse.joined().read(),
        warehouse.outages().read(),
        warehouse.weather().read(),
    )
    return warehouse.publish(AUDIT_RESULTS, results)


def gate_joined(warehouse: Warehouse) -> None:
    """Audit the stored joined table without modifying it, and fail unless every county passes."""
    if failures := audit_joined(warehouse).filter("NOT passed").count():
        raise DataQualityError(
            f"{models.JOINED_MODEL} has null ids, missing rows or stale rows in {failures} counties"
        )


def joined_table_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report per-county drift between the joined table and its sources after a merge and an enrichment."""
    warehouse = Warehouse.scratch(spark, inputs)
    rebuild_models(warehouse)
    merge_batch(warehouse, batch_id="first")
    enrich_outages(warehouse)
    return audit_joined(warehouse)
