"""Per-poll load metrics and detection of late-arriving features that would overwrite newer data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.clock import seconds_between, to_epoch_hour
from stormledger.operators.joins import semi_join, anti_join
from stormledger.operators.running import (
    running_max,
    running_min,
    with_running_aggregates,
)
from stormledger.sources.inputs import Inputs, read_input
from stormledger.sources.scratch import materialize


def compute_load_metrics(features: DataFrame, outages: DataFrame) -> DataFrame:
    """Return each poll's delivered, inserted and updated counts, maximum delay and a sample feature ID."""
    objectid = F.col("objectid")
    poll_metrics = (
        features.groupBy("polled_at", "objectid", "feature_id")
        .agg(F.count("*").alias("delivered"), F.max("landed_at").alias("landed_at"))
        .groupBy("polled_at")
        .agg(
            F.sum("delivered").alias("delivered"),
            F.count("*").alias("features"),
            F.count_if(objectid.isNull()).alias("keyless"),
            F.count_distinct(objectid).alias("outages"),
            F.max("landed_at").alias("landed_at"),
            F.min("feature_id").alias("sample_feature_id"),
        )
    )
    first_polls = (
        features.filter(objectid.isNotNull())
        .groupBy("objectid")
        .agg(F.min("polled_at").alias("polled_at"))
    )
    insert_counts = (
        anti_join(first_polls, outages, ["objectid"])
        .groupBy("polled_at")
        .agg(F.count("*").alias("inserted"))
    )

    inserted = F.coalesce("inserted", F.lit(0))
    return poll_metrics.join(insert_counts, "polled_at", "left").select(
        "polled_at",
        "delivered",
        "features",
        "keyless",
        inserted.alias("inserted"),
        (F.col("outages") - inserted).alias("updated"),
        seconds_between("polled_at", "landed_at").alias("max_delay_seconds"),
        "sample_feature_id",
    )


def find_stale_features(features: DataFrame) -> DataFrame:
    """Return features that arrived after a newer poll of the same outage, and when each was corrected.

    Stale features never advance the running maximum poll time, so the correction is the next non-stale
    feature. Both running aggregates are bucketed by arrival hour, since one outage may have any number
    of features. The second runs only on outages that have a stale feature.
    """
    arrivals = (
        features.filter(F.col("objectid").isNotNull())
        .select("feature_id", "objectid", "polled_at", "landed_at")
        .distinct()
    )
    window_args = {
        "keys": ["objectid"],
        "order": ["landed_at", "feature_id"],
        "bucket": to_epoch_hour("landed_at"),
    }
    is_stale = F.col("polled_at") < F.col("newest_polled_at")
    with_latest_poll = with_running_aggregates(
        arrivals, columns={"newest_polled_at": running_max("polled_at")}, **window_args
    )
    with_latest_poll = materialize(with_latest_poll, "compared-features")
    affected = semi_join(
        with_latest_poll, with_latest_poll.filter(is_stale), ["objectid"]
    )
    next_fresh_arrival = running_min(F.when(~is_stale, F.col("landed_at")))
    with_repaired_at = with_running_aggregates(
        affected,
        columns={"repaired_at": next_fresh_arrival},
        descending=True,
        **window_args
    )
    return with_repaired_at.filter(is_stale).drop("landed_at")


def poll_load_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report rows delivered, outages inserted and updated, and a sample record for each poll."""
    return compute_load_metrics(
        read_input(spark, inputs, "outage_features"),
        read_input(spark, inputs, "outage_data"),
    )


def late_poll_overwrites(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find late-arriving features that overwrite newer values when polls are merged in arrival order."""
    return find_stale_features(read_input(spark, inputs, "outage_features"))
