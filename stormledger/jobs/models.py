"""Build the joined outage-weather table (full or incremental refresh) and the incident table."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.jobs.ingest import StagedMerge
from stormledger.jobs.quality import TEST_RESULTS
from stormledger.operators.checks import NotNull, Unique, enforce_checks, run_checks
from stormledger.operators.joins import semi_join
from stormledger.plans.warehouse import models
from stormledger.plans.warehouse.batches import (
    apply_row_deltas,
    compute_joined_deltas,
    compute_outage_deltas,
)
from stormledger.sources.inputs import Inputs
from stormledger.sources.scratch import materialize
from stormledger.sources.table import Batch
from stormledger.sources.warehouse import OUTAGES, Warehouse

INCIDENT_TABLE = "incident_weather"
JOINED_CHANGES = "joined_row_changes"

INCIDENT_CHECKS = (
    NotNull(INCIDENT_TABLE, "incident_id"),
    Unique(INCIDENT_TABLE, "incident_id"),
)


def rebuild_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish both staging views, overwrite the joined table and return the three models by name."""
    outages = models.stage_outages(warehouse.outages().read())
    weather = models.stage_weather(warehouse.weather().read())
    joined = warehouse.joined()
    joined.replace(
        models.join_weather(outages, weather), note=warehouse.source_versions()
    )
    model_dfs = {
        models.OUTAGE_MODEL: outages,
        models.WEATHER_MODEL: weather,
        models.JOINED_MODEL: joined.read(),
    }
    return {name: models.publish_view(name, df) for name, df in model_dfs.items()}


def build_and_test(warehouse: Warehouse) -> DataFrame:
    """Rebuild the models, test them if the build succeeds and return the published test results."""
    return warehouse.publish(
        TEST_RESULTS, run_checks(rebuild_models(warehouse), models.MODEL_CHECKS)
    )


def build_gated(warehouse: Warehouse) -> None:
    """Rebuild and test the staging views and the joined table, raising if the build or any test fails."""
    enforce_checks(build_and_test(warehouse))


def refresh_joined(
    warehouse: Warehouse, batch: DataFrame | None = None, *, batch_id: str
) -> DataFrame:
    """Merge a cleaned batch, refresh the joined table and return the joined rows changed by the merge.

    The joined table records the outage and weather versions it was built from. If it is behind by only this
    merge, just the affected day partitions are rewritten. If other jobs have updated the sources, it is rebuilt.
    A call with the ``batch_id`` of the last refresh is treated as a retry and only runs the unfinished steps.
    """
    batch_key = Batch("joined_refresh", batch_id)
    changes = warehouse.table(JOINED_CHANGES)
    if not warehouse.outages().holds(batch_key):
        weather = models.stage_weather(warehouse.weather().read())
        base_versions = warehouse.source_versions()
        merge = StagedMerge(
            warehouse, warehouse.input("outage_batch") if batch is None else batch
        )
        outage_deltas = materialize(
            compute_outage_deltas(merge.stored, merge.updates, merge.inserts),
            "outage-changes",
        )
        metadata = {
            "batch": batch_id,
            "from": base_versions,
            "to": base_versions | {OUTAGES: warehouse.outages().version + 1},
        }
        matched_weather = materialize(
            semi_join(weather, outage_deltas, ["incident_id"]), "changed-weather"
        )
        changes.replace(
            compute_joined_deltas(outage_deltas, matched_weather), note=metadata
        )
        merge.publish(batch_key)

    joined = warehouse.joined()
    current_versions = warehouse.source_versions()
    if changes.note == {"batch": batch_id, "from": joined.note, "to": current_versions}:
        partitions = joined.touched_by(changes.read())
        joined.replace(
            apply_row_deltas(joined.read(partitions), changes.read()),
            partitions,
            note=current_versions,
        )
    elif joined.note != current_versions:
        rebuild_models(warehouse)
    return changes.read()


def build_incident_table(warehouse: Warehouse) -> DataFrame:
    """Overwrite the incident table (one row per incident) and check that ``incident_id`` is unique and non-null."""
    df = models.incidents_with_weather(
        warehouse.outages().read(), warehouse.weather().read()
    )
    incidents = warehouse.publish(INCIDENT_TABLE, df)
    enforce_checks(run_checks({INCIDENT_TABLE: incidents}, INCIDENT_CHECKS))
    return incidents


def warehouse_model_build(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build and test the models, and return the joined table whether or not the tests pass."""
    warehouse = Warehouse.scratch(spark, inputs)
    build_and_test(warehouse)
    return warehouse.joined().read()


def joined_incremental_refresh(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Incrementally apply one merge to the joined table and return the changed rows."""
    return refresh_joined(Warehouse.scratch(spark, inputs), batch_id="first")


def incident_weather_table(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build and return the incident table, with the latest outage and weather record for each incident."""
    return build_incident_table(Warehouse.scratch(spark, inputs))
