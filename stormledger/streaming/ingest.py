"""Stream the 15-minute feed polls into the outage table and a table of latest outage states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormledger.functions.outages import objectid_partition
from stormledger.jobs.ingest import load_responses, read_stored_outages
from stormledger.operators.latest import get_latest_records
from stormledger.plans.polls.cleaning import (
    COLUMN_OF_ATTRIBUTE,
    cleaned_attribute_columns,
)
from stormledger.sources.inputs import Inputs
from stormledger.sources.table import Batch
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    load_each_batch,
    read_stream,
)

LATEST_OUTAGES = "latest_outages"

_STATE_KEYS = ("objectid", "feature_id", "polled_at")
_STATE_ATTRIBUTES = (
    "IncidentId",
    "County",
    "OutageStatus",
    "EstimatedRestoreDate",
    "ImpactedCustomers",
)


def start_ingest(
    warehouse: Warehouse,
    pace: TriggerConfig = AVAILABLE_NOW,
    responses: DataFrame | None = None,
) -> StreamingQuery:
    """Upsert landed feed responses into the outage table, and quarantine invalid ones.

    Each stored row records its source feature, so a late or replayed batch cannot overwrite newer data.
    """
    responses = (
        read_stream(warehouse, "outage_responses", pace)
        if responses is None
        else responses
    )
    return load_each_batch(responses, warehouse, "ingest", pace, load_responses)


def _get_latest_states(states: DataFrame) -> DataFrame:
    return get_latest_records(states, ["objectid"], ["polled_at", "feature_id"])


def upsert_states(warehouse: Warehouse, features: DataFrame, batch: Batch) -> None:
    """Upsert a batch of polled features into the latest states. An older poll never overwrites a newer one."""
    cleaned_columns = cleaned_attribute_columns()
    column_names = [COLUMN_OF_ATTRIBUTE[attribute] for attribute in _STATE_ATTRIBUTES]
    states = _get_latest_states(features).select(
        *_STATE_KEYS, *(cleaned_columns[name].alias(name) for name in column_names)
    )
    warehouse.table(LATEST_OUTAGES, objectid_partition()).upsert(
        states, _get_latest_states, batch
    )


def start_latest_outages(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain one row per outage with its most recently polled state, regardless of arrival order."""
    features = read_stream(warehouse, "outage_features", pace).filter(
        F.col("objectid").isNotNull()
    )
    projected = features.select(*_STATE_KEYS, *map(str.lower, _STATE_ATTRIBUTES))
    return for_each_batch(projected, warehouse, LATEST_OUTAGES, pace, upsert_states)


def outage_ingest_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream the feed responses into the outage table and return its full final contents."""
    warehouse = Warehouse.scratch(spark, inputs)
    start_ingest(warehouse).awaitTermination()
    return read_stored_outages(warehouse)


def stream_latest_outages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream the polled features and return the latest state of each outage."""
    warehouse = Warehouse.scratch(spark, inputs)
    start_latest_outages(warehouse).awaitTermination()
    return warehouse.table(LATEST_OUTAGES).read()
