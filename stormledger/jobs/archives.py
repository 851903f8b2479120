"""Incremental loads of the weather archive, the provider's outlooks and the outage version history.

Each load rewrites only the affected partitions and is idempotent. The resulting tables are the same whether
rows arrive in one batch, in several batches, out of order or more than once.
"""

from pyspark.sql import DataFrame, SparkSession

from stormledger.functions.clock import to_epoch_day
from stormledger.functions.outages import objectid_partition
from stormledger.plans.polls.history import TRACKED_COLUMNS, build_version_history
from stormledger.plans.polls.sightings import SNAPSHOT_KEY, get_outage_snapshots
from stormledger.plans.weather.outlooks import newest_entries, explode_outlooks
from stormledger.plans.weather.readings import (
    distinct_revisions,
    find_rejected_values,
    validate_readings,
)
from stormledger.sources.inputs import Inputs
from stormledger.sources.warehouse import Warehouse

READING_REVISIONS = "weather_reading_revisions"
READINGS = "weather_readings"
REJECTED_VALUES = "rejected_weather_quarantine"
OUTLOOKS = "weather_outlook_hours"
OUTAGE_OBSERVATIONS = "outage_sightings"
VERSIONS = "outage_versions"


def load_hourly_weather(
    warehouse: Warehouse, hourly: DataFrame | None = None
) -> DataFrame:
    """Upsert archive rows and return the table of validated readings, one per grid point and hour.

    All distinct revisions are retained to distinguish redeliveries from new versions. Out-of-range
    values are set to null and written to a quarantine table with their ``reading_id``.
    """
    hourly = warehouse.input("weather_hourly") if hourly is None else hourly
    revisions, quarantine, readings = (
        warehouse.table(name, to_epoch_day("observed_at"))
        for name in (READING_REVISIONS, REJECTED_VALUES, READINGS)
    )
    revisions.upsert(hourly, distinct_revisions)
    affected_partitions = readings.touched_by(hourly)
    revisions_df = revisions.read(affected_partitions)
    quarantine.replace(find_rejected_values(revisions_df), affected_partitions)
    readings.replace(validate_readings(revisions_df), affected_partitions)
    return readings.read()


def load_outlooks(warehouse: Warehouse, outlooks: DataFrame | None = None) -> DataFrame:
    """Upsert the provider's outlooks, keeping the latest issued per grid point and hour, and return the table."""
    outlooks = warehouse.input("weather_outlooks") if outlooks is None else outlooks
    table = warehouse.table(OUTLOOKS, to_epoch_day("ds"))
    table.upsert(explode_outlooks(outlooks), newest_entries)
    return table.read().drop("position")


def update_version_history(
    warehouse: Warehouse, features: DataFrame | None = None
) -> DataFrame:
    """Merge polls into the outage version history and return the history table.

    Snapshots are stored alongside the history because a late-arriving poll can split an existing version.
    """
    features = warehouse.input("outage_features") if features is None else features
    snapshots, history = (
        warehouse.table(name, objectid_partition())
        for name in (OUTAGE_OBSERVATIONS, VERSIONS)
    )
    updates_df = features.select(*SNAPSHOT_KEY, "feature_id", *TRACKED_COLUMNS)
    snapshots.upsert(updates_df, lambda df: get_outage_snapshots(df, *TRACKED_COLUMNS))
    affected_partitions = history.touched_by(updates_df)
    history.replace(
        build_version_history(snapshots.read(affected_partitions)), affected_partitions
    )
    return history.read()


def weather_hourly_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the provider's hourly archive, and return one validated row per grid point and hour."""
    return load_hourly_weather(Warehouse.scratch(spark, inputs))


def weather_outlook_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the provider's outlooks, and return the latest forecast and risk flag per grid point and hour."""
    return load_outlooks(Warehouse.scratch(spark, inputs))


def outage_version_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write and return one effective-dated version per outage change, preserving history that upserts overwrite."""
    return update_version_history(Warehouse.scratch(spark, inputs))
