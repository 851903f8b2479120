"""Count each event's neighbours within a spatial radius and a lookback window.

Events are bucketed into a spatiotemporal grid and joined with the members of the cells in their search range.
That join would be quadratic in dense regions, so hot cells are split into tiles of bounded size, and a k-d
tree in each tile counts entire subtrees of neighbours at once. The counts are exact.
"""

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.operators.joins import (
    TILE_KEYS,
    find_hot_keys,
    tile_hot_rows,
    lookup_join,
)
from stormledger.sources.scratch import materialize

# A cell is hot if joining it would compare more than this many pairs.
HOT_CELL_PAIRS = 100_000
TILE_ROWS = 20_000

_AXES = ("x", "y", "z")
_POINT_COLUMNS = ("second", *_AXES)
_NEIGHBOUR_STATS_SCHEMA = "second bigint, x double, y double, z double, neighbours bigint, age bigint, id string"

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_recent_neighbours(
    events: DataFrame,
    radius: float,
    seconds: int,
    crowded_pairs: int = HOT_CELL_PAIRS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """For each event, count the events within ``radius`` that occurred 1 to ``seconds`` seconds earlier.

    ``events`` must have a string ``id``, an integer ``second`` and the coordinates ``x``, ``y`` and ``z``.
    Only events with neighbours are returned, with the count in ``neighbours`` and the most recent
    neighbour in ``latest_second`` and ``latest_id``. Ties are broken by the smallest id.
    """
    events = materialize(events.select("id", *_POINT_COLUMNS), "events")
    # Events with the same coordinates and second share their neighbours, so collapse them into one weighted point.
    points = events.groupBy(*_POINT_COLUMNS).agg(
        *sql("count(*) AS weight", "min(id) AS id")
    )
    axis_specs = {axis: (radius, radius, 4 * radius) for axis in _AXES} | {
        "second": (seconds, 0, seconds)
    }
    cell_sql = ", ".join(
        f"floor({axis} / {cell_size}D) AS {axis}_cell"
        for axis, (_, _, cell_size) in axis_specs.items()
    )
    members = points.selectExpr("*", f"struct({cell_sql}) AS cell")
    probes = _explode_search_cells(points.select(*_POINT_COLUMNS), axis_specs)

    hot_cells = find_hot_keys(probes, members, "cell", crowded_pairs, tile_rows)
    if hot_cells is None:
        partial_stats = _search_pairwise(probes, members, radius, seconds)
    else:
        # Both sides share lineage; ``toDF`` gives each distinct column references, which cogroup requires.
        probe_tiles, member_tiles = (
            side.toDF(*side.columns).groupBy("cell", *TILE_KEYS)
            for side in tile_hot_rows(probes, members, hot_cells, "cell")
        )
        tile_stats = probe_tiles.cogroup(member_tiles).applyInArrow(
            lambda probe_table, member_table: _TileSearch(
                probe_table, member_table, radius, seconds
            ).findings(),
            _NEIGHBOUR_STATS_SCHEMA,
        )
        partial_stats = _search_pairwise(
            probes, members.join(hot_cells, "cell", "left_anti"), radius, seconds
        ).union(tile_stats)

    totals = partial_stats.groupBy(*_POINT_COLUMNS).agg(
        *sql("sum(neighbours) AS neighbours", "min(struct(age, id)) AS latest")
    )
    return lookup_join(events, totals, _POINT_COLUMNS, "inner").selectExpr(
        "id",
        "second",
        "neighbours",
        "-latest.age AS latest_second",
        "latest.id AS latest_id",
    )


def _explode_search_cells(
    points: DataFrame, axis_specs: Mapping[str, tuple]
) -> DataFrame:
    """Emit one row per point and search cell. ``axis_specs`` maps each axis to (lookback, lookahead, cell size)."""
    for axis, (lookback, lookahead, cell_size) in axis_specs.items():
        cells_sql = f"sequence(floor(({axis} - {lookback}D) / {cell_size}D), floor(({axis} + {lookahead}D) / {cell_size}D))"
        points = points.selectExpr("*", f"explode({cells_sql}) AS {axis}_cell")
    return points.select(
        *_POINT_COLUMNS,
        F.struct(*(f"{axis}_cell" for axis in axis_specs)).alias("cell"),
    )


def _search_pairwise(
    probes: DataFrame, members: DataFrame, radius: float, seconds: int
) -> DataFrame:
    """Find neighbours by comparing each probe with every member of its cell."""
    squared_distance = " + ".join(
        f"({axis} - other.{axis}) * ({axis} - other.{axis})" for axis in _AXES
    )
    return (
        probes.join(
            members.select(
                "cell", F.struct(*_POINT_COLUMNS, "weight", "id").alias("other")
            ),
            "cell",
        )
        .filter(
            f"second - other.second BETWEEN 1 AND {seconds} AND {squared_distance} <= {radius * radius}D"
        )
        .selectExpr(
            *_POINT_COLUMNS,
            "other.weight AS neighbours",
            "-other.second AS age",
            "other.id",
        )
    )


class _TileSearch:
    """A k-d tree range search of one tile's probes against its members.

    Members are sorted by ascending time, then descending id. Each probe's lookback window is therefore a
    contiguous index range, and its latest neighbour is the match with the highest index.
    """

    _CLUMP = 64

    def __init__(
        self, probes: pa.Table, members: pa.Table, radius: float, seconds: int
    ):
        self._probes = probes.select(_POINT_COLUMNS)
        self._members = members.sort_by([("second", "ascending"), ("id", "descending")])
        self._squared_radius = radius * radius
        self._centres, self._places = (
            np.column_stack([table[axis].to_numpy() for axis in _AXES])
            for table in (self._probes, self._members)
        )
        self._times, self._weights = (
            self._members[name].to_numpy() for name in ("second", "weight")
        )
        probe_times = probes["second"].to_numpy()
        self._first, self._stop = np.searchsorted(
            self._times, [probe_times - seconds, probe_times]
        )
        self._counts = np.zeros(len(probe_times), dtype=np.int64)
        self._latest = np.full(len(probe_times), -1)

    def findings(self) -> pa.Table:
        """Return the neighbour count and latest neighbour for each probe with a match in this tile."""
        self._visit(
            np.flatnonzero(self._first < self._stop), np.arange(len(self._times))
        )
        matched_indices = np.flatnonzero(self._counts)
        latest_indices = self._latest[matched_indices]
        latest_ids = self._members["id"].take(latest_indices)
        stats = {
            "neighbours": self._counts[matched_indices],
            "age": -self._times[latest_indices],
            "id": latest_ids,
        }
        return pa.table(
            {name: self._probes[name].take(matched_indices) for name in _POINT_COLUMNS}
            | stats
        )

    def _is_within(self, offsets: np.ndarray) -> np.ndarray:
        return np.einsum("...i,...i", offsets, offsets) <= self._squared_radius

    def _record(
        self, probe_indices: np.ndarray, counts: np.ndarray, latest_indices: np.ndarray
    ) -> None:
        self._counts[probe_indices] += counts
        self._latest[probe_indices] = np.maximum(
            self._latest[probe_indices], np.where(counts > 0, latest_indices, -1)
        )

    def _visit(self, probe_indices: np.ndarray, member_indices: np.ndarray) -> None:
        if not len(probe_indices):
            return
        member_coords = self._places[member_indices]
        probe_coords = self._centres[probe_indices]
        lower_offsets = member_coords.min(axis=0) - probe_coords
        upper_offsets = probe_coords - member_coords.max(axis=0)
        covers_bbox = self._is_within(np.minimum(lower_offsets, upper_offsets))
        overlapping_probes = probe_indices[
            self._is_within(np.maximum(lower_offsets, upper_offsets).clip(min=0))
            & ~covers_bbox
        ]

        covering_probes = probe_indices[covers_bbox]
        start, stop = np.searchsorted(
            member_indices, [self._first[covering_probes], self._stop[covering_probes]]
        )
        cumulative_weights = np.concatenate(
            [[0], self._weights[member_indices].cumsum()]
        )
        self._record(
            covering_probes,
            cumulative_weights[stop] - cumulative_weights[start],
            member_indices[stop - 1],
        )

        if len(member_indices) > self._CLUMP:
            widest_axis_order = np.argsort(
                member_coords[:, np.ptp(member_coords, axis=0).argmax()]
            )
            for child_indices in np.array_split(member_indices[widest_axis_order], 2):
                self._visit(overlapping_probes, np.sort(child_indices))
        else:
            is_recent = (self._first[overlapping_probes, None] <= member_indices) & (
                member_indices < self._stop[overlapping_probes, None]
            )
            is_neighbour = is_recent & self._is_within(
                self._centres[overlapping_probes, None] - member_coords
            )
            self._record(
                overlapping_probes,
                is_neighbour @ self._weights[member_indices],
                (is_neighbour * member_indices).max(axis=1),
            )
