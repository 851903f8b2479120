"""Flatten the weather provider's forecasts from parallel arrays into rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.clock import TIMESTAMP_MINUTES_PATTERN, parse_timestamp
from stormledger.functions.measures import build_measure_columns
from stormledger.functions.numbers import FINITE_OR_NULL_SQL
from stormledger.functions.risk import at_risk
from stormledger.operators.latest import get_latest_records


def explode_outlooks(outlooks: DataFrame) -> DataFrame:
    """Explode each distinct outlook into one row per parseable valid time (``ds``, in UTC), with a risk flag.

    A measure is null if its array is missing or too short, or its value isn't finite.
    """
    utc_offset = F.col("utc_offset_seconds").cast("interval second")
    return (
        outlooks.dropDuplicates(["outlook_id"])
        .select("*", F.posexplode("hourly.local_time").alias("position", "local_time"))
        .select(
            "latitude",
            "longitude",
            (
                parse_timestamp("local_time", TIMESTAMP_MINUTES_PATTERN) - utc_offset
            ).alias("ds"),
            "outlook_id",
            "issued_at",
            "position",
            *build_measure_columns(
                FINITE_OR_NULL_SQL.format("get(hourly.{0}, position)")
            ),
        )
        .filter(F.col("ds").isNotNull())
        .withColumn("forecast_outage", at_risk())
    )


def newest_entries(entries: DataFrame) -> DataFrame:
    """Return the most recently issued forecast row for each grid point and valid time."""
    return get_latest_records(
        entries,
        ["latitude", "longitude", "ds"],
        ["issued_at", "outlook_id", "position"],
    )
