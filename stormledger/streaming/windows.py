"""Streaming counts of the outages listed per county over one-hour sliding windows.

Streaming aggregations do not support exact distinct counts. Recent on-time features are therefore stored
in a narrow state table, from which each batch recomputes the affected windows.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormledger.functions import sql
from stormledger.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_QUARTER_HOUR,
    from_epoch_seconds,
    to_epoch_day,
    to_time_bucket,
)
from stormledger.functions.outages import is_unplanned, or_unknown
from stormledger.operators.joins import semi_join, anti_join
from stormledger.sources.inputs import Inputs
from stormledger.sources.table import Batch
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.recent import RecentRowStore, time_partition
from stormledger.streaming.runner import (
    AVAILABLE_NOW,
    MAX_POLL_DELAY,
    TriggerConfig,
    for_each_batch,
    is_within_allowed_lateness,
    read_stream,
)

COUNTY_WINDOWS = "county_windows"
LISTINGS = "county_listings"
LATE_FEATURES = "late_features"


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode each row into its four sliding windows, indexed by their starting quarter hour."""
    bucketed_df = df.withColumn(
        "quarter", to_time_bucket("polled_at", SECONDS_PER_QUARTER_HOUR)
    )
    return bucketed_df.selectExpr("*", "explode(array(0, 1, 2, 3)) AS back").selectExpr(
        *df.columns, "quarter - back AS window"
    )


def _window_start(window_expr: str = "window") -> Column:
    return from_epoch_seconds(f"({window_expr}) * {SECONDS_PER_QUARTER_HOUR}").alias(
        "window_start"
    )


def _count_per_window(windowed_df: DataFrame) -> DataFrame:
    """Count features and distinct outages per county and window.

    Each outage's windows are packed into 64-bit bitmaps, which reduces its many listings to one or two
    rows before the shuffle.
    """
    bitmask_expr = "shiftleft(1L, int(pmod(window, 64)))"
    outages_df = (
        windowed_df.filter("objectid IS NOT NULL")
        .groupBy("county", "objectid", F.expr("shiftright(window, 6) AS word"))
        .agg(
            *sql(
                f"bit_or({bitmask_expr}) AS listed",
                f"bit_or(IF(is_unplanned, {bitmask_expr}, 0)) AS unplanned",
            )
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("bit_get(listed, bit) = 1")
        .selectExpr(
            "county",
            "word * 64 + bit AS window",
            "bit_get(unplanned, bit) = 1 AS outage_is_unplanned",
        )
    )
    count_exprs = {
        "features": "count_if(outage_is_unplanned IS NULL)",
        "outages": "count(outage_is_unplanned)",
        "unplanned_outages": "count_if(outage_is_unplanned)",
    }
    return (
        outages_df.unionByName(
            windowed_df.select("county", "window"), allowMissingColumns=True
        )
        .groupBy("county", "window")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
        .select("county", _window_start(), *count_exprs)
    )


def _quarantine_late_features(
    warehouse: Warehouse, late_df: DataFrame, batch: Batch
) -> None:
    late_table = warehouse.table(LATE_FEATURES, to_epoch_day("landed_at"))
    if late_table.version:
        late_df = anti_join(
            late_df, late_table.read(late_table.touched_by(late_df)), ["feature_id"]
        )
    late_table.append(late_df.distinct(), batch)


def update_windows(
    warehouse: Warehouse,
    features: DataFrame,
    batch: Batch,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Quarantine a batch's late features, store the rest, and recompute the affected windows."""
    allowed_lateness = MAX_POLL_DELAY + pace.disorder_hours * SECONDS_PER_HOUR
    listing_store = RecentRowStore(
        warehouse,
        LISTINGS,
        "polled_at",
        ["landed_at"],
        allowed_lateness,
        reach=SECONDS_PER_HOUR,
    )
    if listing_store.table.holds(batch):
        return
    _quarantine_late_features(
        warehouse, features.filter(~is_within_allowed_lateness()), batch
    )

    incoming_df = listing_store.admit(
        features.filter(is_within_allowed_lateness()), batch
    )
    new_df = incoming_df.select(
        "feature_id",
        "polled_at",
        or_unknown("county").alias("county"),
        "objectid",
        is_unplanned("outagetype").alias("is_unplanned"),
    ).distinct()

    windows_table = warehouse.table(COUNTY_WINDOWS, time_partition("window_start"))
    if listing_store.table.version:
        existing_df = listing_store.table.read(
            listing_store.periods_around(incoming_df)
        )
        new_df = anti_join(new_df, existing_df, ["feature_id"])
        affected_windows_df = _explode_windows(incoming_df.select("polled_at")).select(
            "window", _window_start()
        )
        recomputed_df = _count_per_window(
            semi_join(
                _explode_windows(existing_df.union(new_df)),
                affected_windows_df,
                ["window"],
            )
        )
        partitions = windows_table.touched_by(affected_windows_df)
        unchanged_df = anti_join(
            windows_table.read(partitions), affected_windows_df, ["window_start"]
        )
        windows_table.replace(recomputed_df.union(unchanged_df), partitions, batch)
    else:
        windows_table.replace(_count_per_window(_explode_windows(new_df)), batch=batch)

    # Write the listings last, so a replay after a failure sees the same existing rows.
    listing_store.add(new_df, incoming_df, batch)


def start_county_windows(
    warehouse: Warehouse, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start streaming county counts over one-hour windows that slide every 15 minutes, including open windows."""
    features = read_stream(warehouse, "outage_features", pace)
    return for_each_batch(
        features, warehouse, COUNTY_WINDOWS, pace, partial(update_windows, pace=pace)
    )


def stream_county_windows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stream the polled features and return feature and outage counts per county and window."""
    warehouse = Warehouse.scratch(spark, inputs)
    start_county_windows(warehouse).awaitTermination()
    return warehouse.table(COUNTY_WINDOWS).read()
