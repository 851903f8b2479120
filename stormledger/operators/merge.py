"""Join-based upserts for tables whose primary key is declared but not enforced.

Target rows are never deleted or deduplicated: a source row overwrites every target row with its key, even
with null values. The result is a left join plus an anti join rather than one full outer join, because Spark
can neither broadcast a side of a full outer join nor split its skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators.joins import lookup_join, anti_join
from stormledger.operators.latest import get_latest_records


def find_matched_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return one row per key present on both sides, with ``is_ambiguous`` flagging duplicates in the source."""
    source_keys = source.groupBy(key).agg((F.count("*") > 1).alias("is_ambiguous"))
    return source_keys.join(target.select(key).distinct(), key)


def split_source(
    source: DataFrame, matched_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the source into updates, inserts and ambiguous rows, given materialized ``find_matched_keys`` output."""
    return (
        source.join(matched_keys.filter("NOT is_ambiguous"), key, "left_semi"),
        source.join(matched_keys, key, "left_anti"),
        source.join(matched_keys.filter("is_ambiguous"), key, "left_semi"),
    )


def apply_updates(
    target: DataFrame, updates: DataFrame, key: str, newer_by: str | None = None
) -> DataFrame:
    """Overwrite matching ``target`` rows with the columns of ``updates``, which must have one row per key.

    ``newer_by`` names a struct column holding a ``source`` and a version. When set, a target row is kept if it
    has the same source and an equal or higher version. Versions from different sources aren't comparable.
    """
    update_columns = [name for name in updates.columns if name != key]
    update_condition = "incoming IS NOT NULL"
    if newer_by:
        update_condition = f"coalesce(incoming.{newer_by} > {newer_by} OR incoming.{newer_by}.source != {newer_by}.source, {update_condition})"
    update_exprs = {
        name: f"IF(wins, incoming.{name}, {name}) AS {name}" for name in update_columns
    }
    return (
        lookup_join(
            target,
            updates.selectExpr(key, f"struct({', '.join(update_columns)}) AS incoming"),
            [key],
        )
        .selectExpr("*", f"{update_condition} AS wins")
        .selectExpr(*(update_exprs.get(name, name) for name in target.columns))
    )


def deduplicate_source(
    source: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key according to ``order_by``, plus every distinct record with a null key."""
    return get_latest_records(
        source,
        [key, *(f"IF({key} IS NULL, {name}, NULL)" for name in order_by)],
        order_by,
    )


def merge_newer(
    target: DataFrame, source: DataFrame, key: str, version_column: str
) -> DataFrame:
    """Upsert ``deduplicate_source`` output so that batching, arrival order and replays don't affect the result.

    Each target row stores the version that wrote it in ``version_column``. An older record never overwrites a
    newer one from the same source. A null-key record is identified by its version alone and inserted once.
    """
    has_key = F.col(key).isNotNull()
    return (
        apply_updates(target, source, key, newer_by=version_column)
        .unionByName(anti_join(source.filter(has_key), target, [key]))
        .unionByName(
            anti_join(
                source.filter(~has_key), target.filter(~has_key), [version_column]
            )
        )
    )
