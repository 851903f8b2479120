"""A point-in-polygon join that scales to large inputs on both sides.

Each polygon is indexed by the few square cells that its bounding box overlaps, in a grid whose resolution
matches the polygon's extent. Each point probes one cell per resolution in use, so the join is an ordinary
equi-join and the number of index rows per polygon is bounded regardless of its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.functions.numbers import is_finite
from stormledger.operators.joins import force_shuffle_join, lookup_join

_AXES = ("longitude", "latitude")
_MIN_VERTICES = 3

# Cell sizes are powers of this ratio, so a polygon spans at most ``_CELL_RATIO + 1`` cells per axis.
_CELL_RATIO = 4.0
_SMALLEST_EXTENT = 1e-6

_EDGES_SQL = """zip_with(boundary, concat(slice(boundary, 2, size(boundary)), slice(boundary, 1, 1)),
    (a, b) -> struct(a.longitude AS x0, a.latitude AS y0, b.longitude AS x1, b.latitude AS y1))"""

# Ray casting (even-odd rule): a point is inside if an eastward ray crosses the ring an odd number of times.
_RING_CONTAINS_SQL = """size(filter(edges, e -> (e.y0 > latitude) != (e.y1 > latitude)
    AND longitude < e.x0 + try_divide((e.x1 - e.x0) * (latitude - e.y0), e.y1 - e.y0))) % 2 = 1"""


def find_containing_polygon(
    points: DataFrame, polygons: DataFrame, id_column: str
) -> DataFrame:
    """Return each distinct ``longitude`` and ``latitude`` inside a polygon, with the smallest containing polygon id.

    ``polygons`` must have ``id_column`` and ``boundary``, a ring of (longitude, latitude) structs treated as
    planar coordinates. Rings with fewer than three vertices or a non-finite vertex never match.
    """
    grid_index = with_bounding_boxes(
        polygons.groupBy("boundary").agg(F.min(id_column).alias(id_column))
    )
    for axis in _AXES:
        grid_index = grid_index.withColumn(
            f"{axis}_cell",
            F.explode(
                F.sequence(_cell_index(f"min_{axis}"), _cell_index(f"max_{axis}"))
            ),
        )

    cell_sizes = (
        with_bounding_boxes(polygons.select("boundary"))
        .agg(F.collect_set("cell_size"))
        .scalar()
    )
    probes = (
        points.select(*_AXES)
        .filter(is_finite(*_AXES))
        .distinct()
        .withColumn("cell_size", F.explode(cell_sizes))
        .withColumns({f"{axis}_cell": _cell_index(axis) for axis in _AXES})
    )

    return (
        lookup_join(
            force_shuffle_join(probes),
            grid_index,
            ["cell_size", "longitude_cell", "latitude_cell"],
            "inner",
        )
        .filter(
            " AND ".join(f"{axis} BETWEEN min_{axis} AND max_{axis}" for axis in _AXES)
        )
        .groupBy(*_AXES)
        .agg(F.expr(f"min(IF({_RING_CONTAINS_SQL}, {id_column}, NULL)) AS {id_column}"))
        .filter(F.col(id_column).isNotNull())
    )


def with_bounding_boxes(polygons: DataFrame) -> DataFrame:
    """Return the valid polygons with their edges, bounding box and grid cell size."""
    is_finite_vertex = " AND ".join(
        f"abs(vertex.{axis}) < double('inf')" for axis in _AXES
    )
    extent = f"greatest(max_longitude - min_longitude, max_latitude - min_latitude, {_SMALLEST_EXTENT})"
    bbox_exprs = (
        f"array_{bound}(boundary.{axis}) AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in _AXES
    )
    return (
        polygons.filter(
            f"size(boundary) >= {_MIN_VERTICES} AND forall(boundary, vertex -> {is_finite_vertex})"
        )
        .selectExpr("*", f"{_EDGES_SQL} AS edges", *bbox_exprs)
        .selectExpr(
            "* EXCEPT (boundary)",
            f"pow({_CELL_RATIO}, floor(log({_CELL_RATIO}, {extent}))) AS cell_size",
        )
    )


def _cell_index(coordinate: str) -> Column:
    return F.expr(f"floor({coordinate} / cell_size)")
