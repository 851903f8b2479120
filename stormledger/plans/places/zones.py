"""Assign outages to postal zones by their coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.outages import UNKNOWN, or_unknown
from stormledger.operators.joins import lookup_join
from stormledger.operators.polygons import find_containing_polygon
from stormledger.sources.inputs import Inputs, read_input


def with_zone(outages: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_id``: the lowest ID among the zones containing the outage, or null if there are none."""
    return lookup_join(
        outages,
        find_containing_polygon(outages, zones, "zone_id"),
        ["longitude", "latitude"],
    )


def assign_zones(outages: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each outage with its zone, using the zone's county when its own is missing or unknown."""
    zone_counties = zones.select("zone_id", F.col("county").alias("zone_county"))
    fallback_county = F.when(
        or_unknown("county").isin(UNKNOWN, ""), F.col("zone_county")
    )
    return (
        lookup_join(with_zone(outages, zones), zone_counties, ["zone_id"])
        .withColumn("resolved_county", F.coalesce(fallback_county, "county"))
        .select(
            "objectid", "latitude", "longitude", "county", "zone_id", "resolved_county"
        )
    )


def outage_zone_assignment(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign each outage to a postal zone and fill in unknown counties from the zone."""
    return assign_zones(
        read_input(spark, inputs, "outage_data"),
        read_input(spark, inputs, "postal_zones"),
    )
