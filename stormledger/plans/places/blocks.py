"""Outage analysis on a fine spatial grid: hotspot ranking and spatiotemporal storm clustering."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.clock import from_epoch_hour, to_epoch_hour
from stormledger.functions.geo import has_coordinates_in_range, to_block_index
from stormledger.functions.outages import is_unplanned, parse_customer_count
from stormledger.operators.components import connected_components
from stormledger.operators.running import with_rank
from stormledger.sources.inputs import Inputs, read_input
from stormledger.sources.scratch import materialize

BLOCK_KEYS = ("block_x", "block_y")

# A cell ID encodes hour, block_x and block_y as digits in this base. The globe is 5,761 blocks
# wide, so IDs preserve the cells' sort order and neighbour offsets never wrap around the grid edge.
_CELL_BASE = 1 << 13


def _assign_blocks(outages: DataFrame) -> DataFrame:
    valid_outages = outages.filter(is_unplanned() & has_coordinates_in_range())
    return valid_outages.withColumns(
        {"block_x": to_block_index("longitude"), "block_y": to_block_index("latitude")}
    )


def _with_neighbourhood(
    blocks: DataFrame, output_column: str, aggregate: Column
) -> DataFrame:
    """Add an aggregate over the existing blocks in each block's 3x3 neighbourhood."""
    value_columns = [column for column in blocks.columns if column not in BLOCK_KEYS]
    centre_values = (
        F.expr(f"max(IF(step_x = 0 AND step_y = 0, {name}, NULL)) AS {name}")
        for name in value_columns
    )
    return (
        blocks.selectExpr("*", "explode(array(-1, 0, 1)) AS step_x")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS step_y")
        .groupBy(*sql("block_x + step_x AS block_x", "block_y + step_y AS block_y"))
        .agg(*centre_values, aggregate.alias(output_column))
        .dropna(subset=value_columns)
    )


def rank_hotspots(outages: DataFrame) -> DataFrame:
    """Rank blocks with outages by their neighbourhood outage count and flag local maxima."""
    blocks = (
        _assign_blocks(outages).groupBy(*BLOCK_KEYS).agg(F.count("*").alias("outages"))
    )
    blocks = _with_neighbourhood(blocks, "nearby_outages", F.sum("outages"))
    blocks = _with_neighbourhood(blocks, "highest", F.max("nearby_outages"))
    flagged_blocks = blocks.withColumn(
        "is_peak", F.col("highest") == F.col("nearby_outages")
    ).drop("highest")
    return with_rank(flagged_blocks, "nearby_outages", "hotspot_rank")


def _encode_cell_id(hour, block_x, block_y):
    return (hour * _CELL_BASE + block_x) * _CELL_BASE + block_y


def find_storm_clusters(outages: DataFrame) -> DataFrame:
    """Return one row per connected component of (block, start hour) cells adjacent in space and time."""
    cells = materialize(
        _assign_blocks(outages)
        .filter(F.col("start_time").isNotNull())
        .groupBy(to_epoch_hour("start_time").alias("hour"), *BLOCK_KEYS)
        .agg(
            F.count("*").alias("outages"),
            F.sum(parse_customer_count()).alias("customers"),
        )
        .withColumn("node", _encode_cell_id(F.col("hour"), *map(F.col, BLOCK_KEYS))),
        "storm-cells",
    )
    # Adjacency is symmetric, so each cell only checks the 13 neighbours with a higher ID.
    offsets = [
        offset
        for offset in (
            _encode_cell_id(*deltas) for deltas in product((-1, 0, 1), repeat=3)
        )
        if offset > 0
    ]
    edges = (
        cells.select(F.col("node").alias("a"), F.explode(F.lit(offsets)).alias("step"))
        .select("a", (F.col("a") + F.col("step")).alias("b"))
        .join(cells.select(F.col("node").alias("b")), "b", "left_semi")
    )
    return (
        cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("cluster"))
        .agg(
            from_epoch_hour("min(hour)").alias("first_hour"),
            *(F.min_by(axis, "node").alias(axis) for axis in BLOCK_KEYS),
            from_epoch_hour("max(hour)").alias("last_hour"),
            F.count("*").alias("cells"),
            F.sum("outages").alias("outages"),
            F.sum("customers").alias("customers"),
        )
        .drop("cluster")
    )


def outage_hotspots(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Identify high-risk areas by ranking grid blocks on their neighbourhood outage count."""
    return rank_hotspots(read_input(spark, inputs, "outage_data"))


def outage_storm_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster outages connected in space and time into storms and report their extent and impact."""
    return find_storm_clusters(read_input(spark, inputs, "outage_data"))
