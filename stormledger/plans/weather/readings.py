"""Deduplicate the provider's hourly archive to one reading per grid point and hour.

Grid points and hours are represented as integers. They are cheaper keys than doubles and timestamps,
and neighbours in space or time differ by one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.clock import from_epoch_hour, to_epoch_hour
from stormledger.functions.geo import from_grid_index, to_grid_index
from stormledger.functions.measures import build_measure_columns
from stormledger.functions.numbers import FINITE_OR_NULL_SQL
from stormledger.functions.rows import stack
from stormledger.operators.series import repartition_by_row_count
from stormledger.schemas import MEASURES

POINT_KEYS = ("grid_y", "grid_x")
POINT_HOUR_KEYS = (*POINT_KEYS, "hour")

_ARCHIVE_KEY = ("latitude", "longitude", "observed_at")


def snap_to_grid(time_column: str) -> list[Column]:
    """Return the ``POINT_HOUR_KEYS`` columns: the nearest grid point and the epoch hour of ``time_column``."""
    return [
        to_grid_index("latitude").alias("grid_y"),
        to_grid_index("longitude").alias("grid_x"),
        to_epoch_hour(time_column).alias("hour"),
    ]


def grid_coordinate_columns() -> list[Column]:
    """Return ``latitude`` and ``longitude`` columns derived from the grid indices."""
    return [
        from_grid_index("grid_y").alias("latitude"),
        from_grid_index("grid_x").alias("longitude"),
    ]


def location_and_time_columns() -> list[Column]:
    """Return ``latitude``, ``longitude`` and ``observed_at`` columns derived from ``POINT_HOUR_KEYS``."""
    return [*grid_coordinate_columns(), from_epoch_hour("hour").alias("observed_at")]


def get_latest_readings(
    hourly: DataFrame, usable: str = FINITE_OR_NULL_SQL
) -> DataFrame:
    """Return the latest revision per grid point and hour, applying the ``usable`` SQL template to each measure."""
    return hourly.groupBy(*snap_to_grid("observed_at")).agg(
        F.expr("max(reading_id) AS reading_id"),
        *build_measure_columns(usable.format("max_by({0}, reading_id)")),
    )


def _is_invalid_sql(measure: str) -> str:
    """Build a SQL predicate for invalid values: non-finite, negative wind or precipitation, or humidity outside 0-100."""
    valid_ranges = {
        "windspeed_kph": ">= 0",
        "precip_mm": ">= 0",
        "humidity_pct": "BETWEEN 0 AND 100",
    }
    is_valid = f"{FINITE_OR_NULL_SQL.format(measure)} {valid_ranges.get(measure, 'IS NOT NULL')}"
    return f"{measure} IS NOT NULL AND ({is_valid}) IS NOT TRUE"


def distinct_revisions(hourly: DataFrame) -> DataFrame:
    """Deduplicate redelivered archive rows by ``reading_id``."""
    return repartition_by_row_count(hourly, "reading_id").dropDuplicates(["reading_id"])


def validate_readings(revisions: DataFrame) -> DataFrame:
    """Return the latest of the deduplicated revisions per grid point and hour, with invalid values set to null."""
    by_point_hour = repartition_by_row_count(revisions, *_ARCHIVE_KEY).groupBy(
        *_ARCHIVE_KEY
    )
    latest_readings = by_point_hour.agg(
        *sql("max(reading_id) AS reading_id", "count(*) AS versions"),
        *build_measure_columns("max_by({0}, reading_id)"),
    )
    return latest_readings.selectExpr(
        *_ARCHIVE_KEY,
        "reading_id",
        *(f"IF({_is_invalid_sql(name)}, NULL, {name}) AS {name}" for name in MEASURES),
        "versions",
        " + ".join(f"int({_is_invalid_sql(name)})" for name in MEASURES)
        + " AS rejected_values",
    )


def find_rejected_values(revisions: DataFrame) -> DataFrame:
    """Return one row per invalid value across all revisions, with its ``reading_id`` and ``measure``."""
    rejected_exprs = {
        name: {"rejected_value": f"IF({_is_invalid_sql(name)}, {name}, NULL)"}
        for name in MEASURES
    }
    return revisions.select(
        "reading_id", *_ARCHIVE_KEY, stack("measure", rejected_exprs)
    ).filter("rejected_value IS NOT NULL")
