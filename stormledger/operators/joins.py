"""Skew-resistant joins for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.operators.series import explode_range, repartition_for_compute
from stormledger.sources.scratch import materialize_and_count

_KEY_HASH = "key_hash"

# Hot keys in a many-to-many join are salted into tiles with about this many rows from each side.
TILE_ROWS = 1000
TILE_KEYS = ("left_tile", "right_tile")

# Maximum Bloom filter size in 64-bit words: a 4 MB bit array, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 19


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with few rows per key.

    Adaptive query execution (AQE) broadcasts ``lookup`` if its runtime size allows. Otherwise it splits
    skewed partitions, but only when both sides are read directly from a shuffle. A table that was just
    aggregated on the join keys needs no further shuffle, which would disable skew handling. Adding a
    hash of the keys to the join condition forces that shuffle.
    """
    _require_same_types(df, lookup, keys)
    hashed_df, hashed_lookup = (
        side.withColumn(_KEY_HASH, F.hash(*keys)) for side in (df, lookup)
    )
    return hashed_df.join(hashed_lookup, [*keys, _KEY_HASH], how).drop(_KEY_HASH)


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(
                f"{key} has different types on the two sides, which hash differently"
            )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark's file-based size estimates are too low for highly compressible series."""
    return df.hint("merge")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys occur in ``right``. Either side may have hot keys."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_semi").select(
        *left.columns
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys don't occur in ``right``. Null keys never match."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_anti").select(
        *left.columns
    )


def split_by_bloom_filter(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``left``, without shuffling it, into possible matches and definite non-matches against ``right``.

    Only the possible matches need an exact join. Each key in ``right`` sets three bits of a broadcast Bloom
    filter. The false positive rate rises as the filter fills, but there are no false negatives.
    """
    _require_same_types(left, right, keys)
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod({hash_sql}, {num_words})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
    )
    bloom_filter = right.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bit_mask).alias("sieve_bits")
    )
    probed = left.join(
        F.broadcast(bloom_filter), word_index == F.col("sieve_word"), "left"
    )
    might_match = F.col("sieve_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.filter(might_match).select(*left.columns), probed.filter(
        ~might_match
    ).select(*left.columns)


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many left join that distributes each hot key's output across tasks.

    AQE detects skew by input size, so it misses keys where two moderate inputs multiply into a huge
    output. These keys are identified by row count first, then salted into tiles and joined per tile.
    """
    hot_keys = find_hot_keys(left, right, key, tile_rows**2, tile_rows)
    if hot_keys is None:
        return left.join(right, key, "left")
    left_tiles, right_tiles = tile_hot_rows(left, right, hot_keys, key)
    non_skewed = left.join(hot_keys, key, "left_anti").join(
        right.join(hot_keys, key, "left_anti"), key, "left"
    )
    return non_skewed.unionByName(
        left_tiles.join(right_tiles, [key, *TILE_KEYS]).drop(*TILE_KEYS)
    )


def find_hot_keys(
    left: DataFrame, right: DataFrame, key: str, max_pairs: int, tile_rows: int
) -> DataFrame | None:
    """Return the keys that would produce over ``max_pairs`` rows, with their tile counts, or None if there are none.

    A key with that many right rows is hot even with no left rows, because a left join cannot split its right side.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    hot_keys = (
        tagged_keys.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            *sql(
                "count_if(is_left) AS left_rows", "count_if(NOT is_left) AS right_rows"
            )
        )
        .filter(f"greatest(left_rows, 1D) * right_rows > {max_pairs}")
        .selectExpr(
            key,
            *(
                f"ceil({side}_rows / {tile_rows}) AS {side}_tiles"
                for side in ("left", "right")
            ),
        )
    )
    hot_keys, count = materialize_and_count(hot_keys, "hot-keys")
    return hot_keys if count else None


def tile_hot_rows(
    left: DataFrame, right: DataFrame, hot_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return each side's hot-key rows, salted with ``TILE_KEYS`` so every left-right pair shares exactly one tile."""
    return _assign_tiles(left, hot_keys, key, "left", "right"), _assign_tiles(
        right, hot_keys, key, "right", "left"
    )


def _assign_tiles(
    df: DataFrame, hot_keys: DataFrame, key: str, side: str, other_side: str
) -> DataFrame:
    """Salt each hot-key row with one tile on its own side and replicate it across the other side's tiles.

    Duplicate rows are numbered so that they also spread across tiles. Unlike a random salt, this
    assignment is deterministic across task retries.
    """
    matched_keys = hot_keys.filter(f"{other_side}_tiles > 0")
    row_counts = (
        df.join(matched_keys, key)
        .groupBy(*df.columns, "left_tiles", "right_tiles")
        .count()
    )
    numbered = explode_range(row_counts, "copy", "1", "count", shared=True)
    salted = numbered.select(
        *df.columns,
        F.pmod(F.xxhash64(*df.columns, "copy"), F.col(f"{side}_tiles")).alias(
            f"{side}_tile"
        ),
        F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)).alias(
            f"{other_side}_tile"
        ),
    )
    return repartition_for_compute(salted, key, *TILE_KEYS)
