"""Detect network locations with recurring incidents."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.clock import (
    SECONDS_PER_DAY,
    from_epoch_seconds,
    to_epoch_seconds,
)
from stormledger.functions.geo import EARTH_RADIUS_M, to_ecef_metres, has_valid_location
from stormledger.functions.outages import is_unplanned
from stormledger.operators.proximity import find_recent_neighbours
from stormledger.sources.inputs import Inputs, read_input

WITHIN_METRES = 500
WITHIN_SECONDS = 7 * SECONDS_PER_DAY


def find_repeated_incidents(outages: DataFrame) -> DataFrame:
    """Return incidents within 500 metres of another from the preceding week, with the most recent match.

    An incident takes its start time and location from its earliest outage.
    """
    incidents = (
        outages.filter(is_unplanned() & has_valid_location())
        .dropna(subset=["incident_id", "start_time"])
        .groupBy(F.col("incident_id").alias("id"))
        .agg(F.min(F.struct("start_time", "latitude", "longitude")).alias("first"))
        .select("id", "first.*")
        .withColumns(
            {
                "second": to_epoch_seconds("start_time"),
                **to_ecef_metres("latitude", "longitude"),
            }
        )
    )
    chord_metres = 2 * EARTH_RADIUS_M * math.sin(WITHIN_METRES / (2 * EARTH_RADIUS_M))
    return find_recent_neighbours(incidents, chord_metres, WITHIN_SECONDS).select(
        F.col("id").alias("incident_id"),
        from_epoch_seconds("second").alias("start_time"),
        F.col("neighbours").alias("forerunners"),
        F.col("latest_id").alias("previous_incident_id"),
        (F.col("second") - F.col("latest_second")).alias("seconds_since"),
    )


def repeat_outage_sites(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find incidents located near other incidents that started in the preceding week."""
    return find_repeated_incidents(read_input(spark, inputs, "outage_data"))
