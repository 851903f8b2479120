"""Approximate distinct incident counts from sketches that can be merged across counties and days.

These are theta sketches, which retain the smallest hashes seen. Unlike with HyperLogLog's default
estimator, row order therefore cannot change an estimate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.outages import or_unknown

# 2^14 hashes: exact up to 16,384 incidents, then a standard error of 0.8%, in at most 128 kB.
_LOG_SKETCH_SIZE = 14


def build_daily_sketches(features: DataFrame) -> DataFrame:
    """Build a ``sketch`` of incident ids and a ``delivered`` row count per county and ``poll_date``."""
    # Sketches ignore empty strings, which are valid ids here, so hash the id first.
    return (
        features.filter(F.col("incidentid").isNotNull())
        .groupBy(
            or_unknown("county").alias("county"),
            F.col("polled_at").cast("date").alias("poll_date"),
            F.xxhash64("incidentid").alias("incident"),
        )
        .count()
        .groupBy("county", "poll_date")
        .agg(
            F.theta_sketch_agg("incident", _LOG_SKETCH_SIZE).alias("sketch"),
            F.sum("count").alias("delivered"),
        )
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``incidents`` per county and day, plus totals with null in each rolled-up column.

    Filter ``sketches`` first to count over a range of days or a set of counties.
    """
    return sketches.cube("county", "poll_date").agg(
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _LOG_SKETCH_SIZE)).alias(
            "incidents"
        ),
        F.sum("delivered").alias("delivered"),
    )
