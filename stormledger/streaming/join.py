"""Incrementally join the outage and weather streams.

A watermarked stream-stream join emits an unmatched outage only after two more days of data, drops
out-of-order rows, and processes a skewed incident in a single task. This join stores recent arrivals as its
state instead. Each batch appends its matches with rows up to two days earlier or later, and maintains
a second table of unmatched outages, from which an outage is removed when its weather arrives.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormledger.functions.clock import SECONDS_PER_HOUR, to_time_bucket
from stormledger.functions.measures import build_measure_columns
from stormledger.functions.numbers import NAN_TO_NULL_SQL
from stormledger.functions.outages import is_unplanned
from stormledger.operators.joins import fan_out_join, lookup_join, semi_join
from stormledger.schemas import MEASURES
from stormledger.sources.inputs import Inputs
from stormledger.sources.table import Batch
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.recent import RecentRowStore, time_partition
from stormledger.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    read_stream,
)

ARRIVALS = "outage_and_weather_arrivals"
PAIRS = "outages_with_arrived_weather"
WITHOUT_WEATHER = "outages_without_weather"

# Join window: the maximum delay between an outage's start and its weather enrichment.
WAIT_HOURS = 48

_OUTAGE_COLUMNS = ("objectid", "incident_id", "start_time", "county")
_WEATHER_COLUMNS = ("enriched_at", *MEASURES)
_WITHIN_JOIN_WINDOW = f"enriched_at >= start_time AND enriched_at <= start_time + INTERVAL {WAIT_HOURS} HOURS"


def _time_bucket(time_column: str) -> Column:
    return to_time_bucket(time_column, WAIT_HOURS * SECONDS_PER_HOUR)


def _outages(arrivals: DataFrame) -> DataFrame:
    """Select outages with a join key of incident and two-day bucket, so only rows close in time are compared."""
    bucket = _time_bucket("start_time").alias("slot")
    return arrivals.filter("start_time IS NOT NULL").select(
        *_OUTAGE_COLUMNS, F.struct("incident_id", bucket).alias("key")
    )


def _bucket_weather(arrivals: DataFrame) -> DataFrame:
    """Replicate each weather row under the join keys of both buckets in which a matching outage could start."""
    bucket = _time_bucket("enriched_at")
    weather = arrivals.filter("enriched_at IS NOT NULL").withColumn(
        "slot", F.explode(F.array(bucket - 1, bucket))
    )
    return weather.select(
        *_WEATHER_COLUMNS, F.struct("incident_id", "slot").alias("key")
    )


def _join_arrivals(
    outage_arrivals: DataFrame, weather_arrivals: DataFrame
) -> DataFrame:
    joined = fan_out_join(
        _outages(outage_arrivals), _bucket_weather(weather_arrivals), "key"
    )
    return joined.filter(_WITHIN_JOIN_WINDOW).drop("key")


def _find_unmatched_outages(
    outage_arrivals: DataFrame, weather_arrivals: DataFrame
) -> DataFrame:
    """Return the outages with no match in ``_join_arrivals``, without computing the many-to-many join.

    A bucket is as long as the join window, so if any of its fetches is in the window, its earliest or latest one is.
    """
    fetch_bounds = (
        _bucket_weather(weather_arrivals)
        .groupBy("key", _time_bucket("enriched_at"))
        .agg(F.expr("array(min(enriched_at), max(enriched_at)) AS fetches"))
        .groupBy("key")
        .agg(F.expr("flatten(collect_list(fetches)) AS fetches"))
    )
    has_weather = f"exists(fetches, enriched_at -> {_WITHIN_JOIN_WINDOW})"
    return (
        lookup_join(_outages(outage_arrivals), fetch_bounds, ["key"])
        .filter(f"{has_weather} IS NOT TRUE")
        .select(*_OUTAGE_COLUMNS)
    )


def update_join(
    warehouse: Warehouse,
    arrived: DataFrame,
    batch: Batch,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Append the new matches for a batch of outage and weather rows, and update the unmatched outages."""
    event_time_sql = "coalesce(start_time, enriched_at)"
    time_columns = ["start_time", "enriched_at"]
    state_store = RecentRowStore(
        warehouse,
        ARRIVALS,
        event_time_sql,
        time_columns,
        pace.disorder_hours * SECONDS_PER_HOUR,
        WAIT_HOURS * SECONDS_PER_HOUR,
    )
    if state_store.table.holds(batch):
        return
    arrived = state_store.admit(arrived, batch)
    candidate_partitions = state_store.periods_around(arrived)

    if state_store.table.version:
        previous_arrivals = state_store.table.read(candidate_partitions)
        combined_arrivals = arrived.unionByName(previous_arrivals)
        matches = _join_arrivals(arrived, combined_arrivals).union(
            _join_arrivals(previous_arrivals, arrived)
        )
    else:
        combined_arrivals = arrived
        matches = _join_arrivals(arrived, arrived)
    warehouse.table(PAIRS).append(matches, batch)

    new_outages = arrived.select(*_OUTAGE_COLUMNS)
    unmatched_table = warehouse.table(
        WITHOUT_WEATHER,
        time_partition("start_time"),
        initial=lambda: new_outages.limit(0),
    )
    # Append new outages, and rewrite only the partitions where an unmatched outage may now have a match.
    affected_partitions = unmatched_table.touched_by(
        semi_join(
            _outages(unmatched_table.read(candidate_partitions)),
            _bucket_weather(arrived),
            ["key"],
        )
    )
    unmatched_table.replace(
        _find_unmatched_outages(
            new_outages.union(unmatched_table.read(affected_partitions)),
            combined_arrivals,
        ),
        affected_partitions,
        batch,
    )

    # Commit the arrivals last, so a batch replayed after a failure sees the same prior state.
    state_store.add(arrived, arrived, batch)


def start_weather_join(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that joins outages to weather fetched within two days of their start and tracks unmatched outages."""
    outages = (
        read_stream(warehouse, "outage_data", pace)
        .filter(is_unplanned())
        .dropna(subset=["start_time"])
    )
    weather = read_stream(warehouse, "weather_data", pace).dropna(
        subset=["incident_id", "enriched_at"]
    )
    arrivals = outages.select(*_OUTAGE_COLUMNS).unionByName(
        weather.select(
            "incident_id", "enriched_at", *build_measure_columns(NAN_TO_NULL_SQL)
        ),
        allowMissingColumns=True,
    )
    return for_each_batch(
        arrivals, warehouse, PAIRS, pace, partial(update_join, pace=pace)
    )


def joined_so_far(warehouse: Warehouse) -> DataFrame:
    """Return the current left join result: matched rows, plus unmatched outages with null weather columns."""
    matched, unmatched = (
        warehouse.table(name).read() for name in (PAIRS, WITHOUT_WEATHER)
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def stream_outage_weather_join(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream both inputs and return the outages left-joined to weather fetched within two days of their start."""
    warehouse = Warehouse.scratch(spark, inputs)
    start_weather_join(warehouse).awaitTermination()
    return joined_so_far(warehouse)
