"""Incrementally sessionize polls into the periods during which each outage was listed.

Spark's streaming session windows emit a session only after it closes. Open sessions matter most here,
so sessions are stored in a table, and each batch merges its snapshots into the sessions of the same outages.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormledger.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_between,
)
from stormledger.functions.outages import objectid_partition, or_unknown
from stormledger.plans.polls.sightings import SNAPSHOT_KEY, get_outage_snapshots
from stormledger.sources.inputs import Inputs
from stormledger.sources.table import Batch
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.recent import RecentRowStore
from stormledger.streaming.runner import (
    AVAILABLE_NOW,
    MAX_POLL_DELAY,
    TriggerConfig,
    for_each_batch,
    is_within_allowed_lateness,
    read_stream,
)

OUTAGE_SESSIONS = "outage_spells"
COUNTED_SNAPSHOTS = "outage_spell_sightings"

# The gap tolerates one missed poll within a session.
SESSION_GAP = 30 * SECONDS_PER_MINUTE


def unite_spells(spells: DataFrame) -> DataFrame:
    """Merge each outage's sessions that overlap or are at most ``SESSION_GAP`` apart."""
    outage_window = Window.partitionBy("objectid").orderBy("first_seen", "last_seen")
    previous_max_end = F.max("last_seen").over(
        outage_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_snapshot = F.max(F.struct("last_seen", "last_feature_id", "last_status"))
    return (
        spells.withColumn("heard_until", previous_max_end)
        .withColumn(
            "spell",
            F.count_if(seconds_between("heard_until", "first_seen") > SESSION_GAP).over(
                outage_window
            ),
        )
        .groupBy("objectid", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("sightings").alias("sightings"),
            latest_snapshot.alias("end"),
        )
        .select(
            "objectid",
            "first_seen",
            "end.last_seen",
            "sightings",
            "end.last_status",
            "end.last_feature_id",
        )
    )


def update_spells(
    warehouse: Warehouse,
    features: DataFrame,
    batch: Batch,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Convert each snapshot in a batch to a single-poll session and merge it into the stored sessions.

    A snapshot counted by an earlier batch is not counted again, but may still correct the status.
    """
    allowed_lateness = MAX_POLL_DELAY + pace.disorder_hours * SECONDS_PER_HOUR
    snapshot_store = RecentRowStore(
        warehouse, COUNTED_SNAPSHOTS, "polled_at", ["landed_at"], allowed_lateness
    )
    if snapshot_store.table.holds(batch):
        return
    features = snapshot_store.admit(features, batch)
    keys_df = features.select(*SNAPSHOT_KEY)
    counted_keys_df = (
        snapshot_store.table.read(snapshot_store.periods_around(keys_df))
        if snapshot_store.table.version
        else keys_df.limit(0)
    )
    new_sessions_df = (
        get_outage_snapshots(features, "outagestatus")
        .join(
            counted_keys_df.withColumn("is_counted", F.lit(True)),
            list(SNAPSHOT_KEY),
            "left",
        )
        .select(
            "objectid",
            F.col("polled_at").alias("first_seen"),
            F.col("polled_at").alias("last_seen"),
            F.col("is_counted").isNull().cast("bigint").alias("sightings"),
            or_unknown("outagestatus").alias("last_status"),
            F.col("feature_id").alias("last_feature_id"),
        )
    )
    # Write the sessions first: if the job fails between the two writes, the replay skips this upsert by batch id.
    warehouse.table(OUTAGE_SESSIONS, objectid_partition()).upsert(
        new_sessions_df, unite_spells, batch
    )
    snapshot_store.add(keys_df.subtract(counted_keys_df), features, batch)


def start_outage_spells(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start the stream that maintains outage sessions. A row up to six hours late may extend one or merge two."""
    features = read_stream(warehouse, "outage_features", pace).filter(
        is_within_allowed_lateness() & F.col("objectid").isNotNull()
    )
    projected_df = features.select(
        *SNAPSHOT_KEY, "feature_id", "landed_at", "outagestatus"
    )
    return for_each_batch(
        projected_df,
        warehouse,
        OUTAGE_SESSIONS,
        pace,
        partial(update_spells, pace=pace),
    )


def stored_spells(warehouse: Warehouse) -> DataFrame:
    """Read the stored sessions, including open ones."""
    return warehouse.table(OUTAGE_SESSIONS).read().drop("last_feature_id")


def stream_outage_sessions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream the polled features and return the sessions for each outage."""
    warehouse = Warehouse.scratch(spark, inputs)
    start_outage_spells(warehouse).awaitTermination()
    return stored_spells(warehouse)
