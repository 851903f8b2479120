"""Weather risk alerts, at most one per grid point and forecast horizon. Alerts are written to an outbox, not sent.

The first reading of each hour is used, and it may arrive up to an hour after it was observed. An hour therefore
stays open until the stream passes that deadline, and only then can it raise an alert. Each point's state (open
hours, last closed hour and last alert) is stored as a table row. Readings are pre-aggregated to one per hour
before the shuffle, which a keyed stateful operator could not do for a hot key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormledger.functions.clock import (
    SECONDS_PER_HOUR,
    from_epoch_hour,
    seconds_between,
    to_epoch_seconds,
)
from stormledger.functions.risk import triggered_rules_mask, format_rule_names
from stormledger.plans.forecast.persistence import HORIZON_HOURS
from stormledger.plans.weather.readings import (
    POINT_KEYS,
    POINT_HOUR_KEYS,
    grid_coordinate_columns,
    snap_to_grid,
)
from stormledger.sources.inputs import Inputs
from stormledger.sources.table import Batch
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    read_stream,
)

ALERT_OUTBOX = "risk_alert_outbox"
ALERT_STATE = "risk_alert_state"

MAX_FETCH_DELAY = SECONDS_PER_HOUR

_PROGRESS_COLUMNS = ("last_alert_hour", "closed_through")


def _advance(point_states: DataFrame, is_closed: str) -> DataFrame:
    """Close the ``open_hours`` whose ``reading`` satisfies ``is_closed``, and collect their alerts in ``raised``."""
    last_alert_hour = "coalesce(try_element_at(raised, -1).hour, last_alert_hour)"
    cooldown_elapsed = (
        f"coalesce(reading.hour - {last_alert_hour} >= {HORIZON_HOURS}, true)"
    )
    new_alerts_sql = f"""aggregate(
        sort_array(filter(open_hours, reading -> {is_closed} AND reading.fired != 0)),
        slice(open_hours, 1, 0),
        (raised, reading) -> IF({cooldown_elapsed}, concat(raised, array(reading)), raised))"""
    max_closed_hour = f"array_max(filter(open_hours, reading -> {is_closed}).hour)"
    return point_states.withColumn("raised", F.expr(new_alerts_sql)).selectExpr(
        *POINT_KEYS,
        f"filter(open_hours, reading -> ({is_closed}) IS NOT TRUE) AS open_hours",
        f"{last_alert_hour} AS last_alert_hour",
        f"greatest(closed_through, {max_closed_hour}) AS closed_through",
        "raised",
    )


def _publish_to_outbox(warehouse: Warehouse) -> None:
    """Idempotently append the alerts from the latest state version to the outbox."""
    state_table = warehouse.table(ALERT_STATE)
    if state_table.version:
        raised = (
            state_table.read()
            .select(*POINT_KEYS, F.inline("raised"))
            .withColumn("rules", format_rule_names("fired"))
        )
        alerts = raised.select(
            *grid_coordinate_columns(),
            from_epoch_hour("hour").alias("alert_at"),
            "reading_id",
            "rules",
        )
        warehouse.table(ALERT_OUTBOX).append(
            alerts, Batch(ALERT_STATE, state_table.version)
        )


def raise_alerts(warehouse: Warehouse, hourly: DataFrame, batch: Batch) -> None:
    """Merge a batch of archive rows into the per-point state, and write alerts for the hours it closes."""
    _publish_to_outbox(warehouse)
    state_table = warehouse.table(ALERT_STATE)
    readings = hourly.filter(
        seconds_between("observed_at", "fetched_at") <= MAX_FETCH_DELAY
    ).select(
        *snap_to_grid("observed_at"),
        "reading_id",
        triggered_rules_mask().alias("fired"),
    )
    if state_table.version:
        readings = readings.unionByName(
            state_table.read().select(*POINT_KEYS, F.inline("open_hours"))
        )
    state_entries = (
        readings.groupBy(*POINT_HOUR_KEYS)
        .agg(
            F.min("reading_id").alias("reading_id"),
            F.min_by("fired", "reading_id").alias("fired"),
        )
        .selectExpr(*POINT_KEYS, "struct(hour, reading_id, fired) AS reading")
        .withColumns(dict.fromkeys(_PROGRESS_COLUMNS, F.lit(None).cast("bigint")))
    )
    if state_table.version:
        state_entries = state_entries.union(
            state_table.read().select(*POINT_KEYS, F.lit(None), *_PROGRESS_COLUMNS)
        )
    # A reading for an already closed hour is a redelivery and must not reopen it.
    open_hours_sql = "filter(collect_list(reading), entry -> (entry.hour <= max(closed_through)) IS NOT TRUE) AS open_hours"
    point_states = state_entries.groupBy(*POINT_KEYS).agg(
        F.expr(open_hours_sql), *(F.max(name).alias(name) for name in _PROGRESS_COLUMNS)
    )
    with_stream_time = point_states.withColumn(
        "clock", hourly.agg(to_epoch_seconds("max(fetched_at)")).scalar()
    )
    state_table.replace(
        _advance(
            with_stream_time,
            f"reading.hour * {SECONDS_PER_HOUR} + {MAX_FETCH_DELAY} < clock",
        ),
        batch=batch,
    )
    _publish_to_outbox(warehouse)


def close_open_hours(warehouse: Warehouse) -> None:
    """Flush alerts for all remaining open hours. Only call this once no more readings will arrive."""
    _publish_to_outbox(warehouse)
    state_table = warehouse.table(ALERT_STATE)
    state_table.replace(_advance(state_table.read(), is_closed="true"))
    _publish_to_outbox(warehouse)


def start_risk_alerts(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that writes weather risk alerts to the outbox, at most once per grid point in 24 hours."""
    return for_each_batch(
        read_stream(warehouse, "weather_hourly", pace),
        warehouse,
        ALERT_OUTBOX,
        pace,
        raise_alerts,
    )


def stream_risk_alerts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream the full weather archive and return the alerts in the outbox."""
    warehouse = Warehouse.scratch(spark, inputs)
    start_risk_alerts(warehouse).awaitTermination()
    close_open_hours(warehouse)
    return warehouse.table(ALERT_OUTBOX).read()
