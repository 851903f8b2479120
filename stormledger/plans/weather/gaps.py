"""Fill gaps in the hourly archive by temporal and spatial interpolation."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.measures import build_measure_columns
from stormledger.functions.rows import stack
from stormledger.operators.joins import force_shuffle_join
from stormledger.operators.series import explode_range
from stormledger.plans.weather.readings import (
    POINT_KEYS,
    POINT_HOUR_KEYS,
    get_latest_readings,
    location_and_time_columns,
)
from stormledger.schemas import MEASURES
from stormledger.sources.inputs import Inputs, read_input
from stormledger.sources.scratch import materialize

_GRID_ROW_STRIDE = 1 << 32
_GAP_FILL_SCHEMA = "grid_y bigint, grid_x bigint, hour bigint, measure string, filled_value double, fill_round int"

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def interpolate_in_time(readings: DataFrame) -> DataFrame:
    """Return every hour from each grid point's first reading to its last, linearly interpolating missing values.

    Window functions find the previous and next non-null values among the existing readings. Each reading
    is then exploded to cover the missing hours that follow it.
    """
    point_window = f"PARTITION BY {', '.join(POINT_KEYS)} ORDER BY hour"
    running_window = f"{point_window} ROWS UNBOUNDED PRECEDING"
    with_bounds = readings.select(
        "*", *build_measure_columns("IF({0} IS NULL, NULL, hour)", "{0}_hour")
    ).select(
        *POINT_KEYS,
        *sql(
            "hour AS reading_hour",
            f"coalesce(lead(hour) OVER ({point_window}) - 1, hour) AS last_hour",
        ),
        *build_measure_columns(
            f"last({{0}}) IGNORE NULLS OVER ({running_window})", "{0}_before"
        ),
        *build_measure_columns(
            f"last({{0}}_hour) IGNORE NULLS OVER ({running_window})", "{0}_since"
        ),
        *build_measure_columns(
            f"lead({{0}}) IGNORE NULLS OVER ({point_window})", "{0}_after"
        ),
        *build_measure_columns(
            f"lead({{0}}_hour) IGNORE NULLS OVER ({point_window})", "{0}_until"
        ),
    )
    interpolation_sql = "{0}_before + ({0}_after - {0}_before) * ((hour - {0}_since) / ({0}_until - {0}_since))"
    filled_flags = (
        f"IF({name}_since < hour AND {name}_until > hour, 1, 0)" for name in MEASURES
    )
    return explode_range(with_bounds, "hour", "reading_hour", "last_hour").select(
        *location_and_time_columns(),
        *build_measure_columns(
            f"IF({{0}}_since = hour, {{0}}_before, {interpolation_sql})"
        ),
        *sql(
            "hour = reading_hour AS has_reading",
            f"{' + '.join(filled_flags)} AS filled_values",
        ),
    )


def interpolate_in_space(hourly: DataFrame) -> DataFrame:
    """Return one row per missing (grid point, hour, measure), filled iteratively from the gap boundary inward.

    Joins find the gaps and fill their boundary points, which completes most gaps. Only interior points and
    their adjacent boundary points go to Python, grouped by hour and measure, so a gap of any depth costs
    one extra shuffle.
    """
    readings = materialize(
        get_latest_readings(hourly).drop("reading_id"), "map-readings"
    )
    gaps = materialize(_fill_gap_boundary(readings), "map-holes")
    interior = gaps.filter("filled_value IS NULL")
    boundary = gaps.filter("filled_value IS NOT NULL")
    interior_neighbours = interior.select(F.inline(_neighbours()), "hour", "measure")
    adjacent_boundary = boundary.join(
        force_shuffle_join(interior_neighbours),
        [*POINT_HOUR_KEYS, "measure"],
        "left_semi",
    )
    filled_interior = (
        interior.unionByName(adjacent_boundary)
        .groupBy("hour", "measure")
        .applyInArrow(_fill_gap_interior, _GAP_FILL_SCHEMA)
    )
    filled_gaps = boundary.withColumn("fill_round", F.lit(1)).unionByName(
        filled_interior
    )
    return filled_gaps.select(
        *location_and_time_columns(), "measure", "filled_value", "fill_round"
    )


def _neighbours() -> Column:
    offsets = ((1, 0), (-1, 0), (0, 1), (0, -1))
    return F.array(
        *(
            F.expr(f"struct(grid_y + {dy} AS grid_y, grid_x + {dx} AS grid_x)")
            for dy, dx in offsets
        )
    )


def _fill_gap_boundary(readings: DataFrame) -> DataFrame:
    """Return each missing value with its neighbours' mean as ``filled_value``, or null if no neighbour has a value."""
    all_hours = readings.agg(F.collect_set("hour")).scalar()
    missing_readings = (
        readings.groupBy(*POINT_KEYS)
        .agg(F.collect_list("hour").alias("hours"))
        .select(
            *POINT_KEYS, F.explode(F.array_except(all_hours, "hours")).alias("hour")
        )
    )
    incomplete_readings = readings.filter(
        " OR ".join(f"{name} IS NULL" for name in MEASURES)
    )
    null_flags = F.struct(*build_measure_columns("{0} IS NULL")).alias("lacks")
    probes = incomplete_readings.unionByName(
        missing_readings, allowMissingColumns=True
    ).select(
        F.struct(*POINT_KEYS).alias("hole"), "hour", null_flags, F.inline(_neighbours())
    )
    neighbour_means = (
        probes.join(force_shuffle_join(readings), list(POINT_HOUR_KEYS), "left")
        .groupBy("hole", "hour", "lacks")
        .agg(*build_measure_columns("avg({0})"))
    )
    unpivoted_measures = stack(
        "measure",
        {name: {"is_hole": f"lacks.{name}", "filled_value": name} for name in MEASURES},
    )
    return (
        neighbour_means.select("hole.*", "hour", unpivoted_measures)
        .filter("is_hole")
        .drop("is_hole")
    )


def _fill_gap_interior(holes: pa.Table) -> pa.Table:
    """Fill and return the interior gap points of one hour and measure, using breadth-first search.

    ``holes`` contains the interior points and the already filled boundary points adjacent to them.
    """
    holes = holes.sort_by([(axis, "ascending") for axis in POINT_KEYS])
    y, x = (holes[axis].to_numpy() for axis in POINT_KEYS)
    point_ids = y * _GRID_ROW_STRIDE + x
    neighbour_ids = point_ids[:, None] + np.array(
        [_GRID_ROW_STRIDE, -_GRID_ROW_STRIDE, 1, -1]
    )
    # Neighbours missing from the table map to a sentinel index whose value is always NaN.
    neighbour_indices = np.where(
        np.isin(neighbour_ids, point_ids),
        np.searchsorted(point_ids, neighbour_ids),
        len(point_ids),
    )
    values = np.append(holes["filled_value"].to_numpy(), np.nan)

    interior = frontier = np.flatnonzero(np.isnan(values[:-1]))
    fill_rounds = np.zeros(len(point_ids), np.int32)
    current_round = 1
    while len(frontier):
        current_round += 1
        known_counts = np.count_nonzero(
            ~np.isnan(values[neighbour_indices[frontier]]), axis=1
        )
        frontier = frontier[known_counts > 0]
        known_counts = known_counts[known_counts > 0]
        values[frontier], fill_rounds[frontier] = (
            np.nansum(values[neighbour_indices[frontier]], axis=1) / known_counts,
            current_round,
        )
        # Only unfilled neighbours of the points just filled are reachable in the next round.
        frontier = np.unique(neighbour_indices[frontier])
        frontier = frontier[(frontier < len(point_ids)) & np.isnan(values[frontier])]

    is_unreachable = fill_rounds[interior] == 0
    return (
        holes.select([*POINT_HOUR_KEYS, "measure"])
        .take(interior)
        .append_column("filled_value", pa.array(values[interior], mask=is_unreachable))
        .append_column(
            "fill_round", pa.array(fill_rounds[interior], mask=is_unreachable)
        )
    )


def weather_gap_interpolation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Interpolate missing hours and values in each grid point's hourly weather series."""
    return interpolate_in_time(
        get_latest_readings(read_input(spark, inputs, "weather_hourly"))
    )


def weather_spatial_fill(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fill the gaps in each hour's weather grid from their boundaries inward."""
    return interpolate_in_space(read_input(spark, inputs, "weather_hourly"))
