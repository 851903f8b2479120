"""Gaps in the polling schedule during which a feed returned no successful response."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.clock import (
    SECONDS_PER_QUARTER_HOUR,
    from_epoch_seconds,
    to_time_bucket,
)
from stormledger.sources.feed import HTTP_OK
from stormledger.sources.inputs import Inputs, read_input


def find_feed_gaps(responses: DataFrame) -> DataFrame:
    """Return one row per feed and maximal run of 15-minute slots without an HTTP 200 response.

    The schedule spans the table's full time range. Each feed gets a sentinel success just before the first
    slot, so every gap follows a successful slot and the schedule never has to be materialized.
    """
    polls = responses.select(
        "feed_id",
        to_time_bucket("polled_at", SECONDS_PER_QUARTER_HOUR).alias("slot"),
        "http_status",
    )
    slot_bounds = polls.agg(
        F.expr("struct(min(slot) AS first_slot, max(slot) AS last_slot)")
    ).scalar()
    feed_window = Window.partitionBy("feed_id").orderBy("slot")
    gaps = (
        polls.union(
            polls.select("feed_id", slot_bounds["first_slot"] - 1, F.lit(HTTP_OK))
        )
        .groupBy("feed_id", "slot")
        .agg(F.expr(f"max(IF(http_status = {HTTP_OK}, slot, NULL)) AS served_slot"))
        .withColumns(
            {
                "first_slot": F.max("served_slot").over(feed_window) + 1,
                "next_slot": F.lead("slot").over(feed_window),
            }
        )
        .groupBy("feed_id", "first_slot")
        .agg(
            *sql(
                "count_if(served_slot IS NULL) AS failed_slots",
                "max_by(next_slot, slot) AS next_served",
            )
        )
        .withColumn(
            "last_slot", F.coalesce(F.expr("next_served - 1"), slot_bounds["last_slot"])
        )
    )
    return gaps.filter("first_slot <= last_slot").select(
        "feed_id",
        from_epoch_seconds(f"first_slot * {SECONDS_PER_QUARTER_HOUR}").alias(
            "gap_start"
        ),
        from_epoch_seconds(f"last_slot * {SECONDS_PER_QUARTER_HOUR}").alias("gap_end"),
        *sql(
            "last_slot - first_slot + 1 AS slots",
            "failed_slots",
            "next_served IS NULL AS ongoing",
        ),
    )


def feed_poll_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each feed's periods without a successful response. Outages listed only during a gap were missed."""
    return find_feed_gaps(read_input(spark, inputs, "outage_responses"))
