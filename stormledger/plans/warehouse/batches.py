"""Stage a batch of cleaned records and preview the changes that merging it would make."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.clock import parse_timestamp
from stormledger.operators.joins import fan_out_join, lookup_join, semi_join, anti_join
from stormledger.operators.merge import apply_updates
from stormledger.operators.series import explode_range
from stormledger.plans.warehouse.models import JOINED_OUTAGE_COLUMNS, stage_outages
from stormledger.schemas import MEASURES, OUTAGE_COLUMNS
from stormledger.sources.inputs import Inputs, read_input

_COMPARED_COLUMNS = sorted(set(OUTAGE_COLUMNS) - {"objectid"})


def stage_batch(batch: DataFrame) -> DataFrame:
    """Cast a batch to the twelve-column outage schema.

    Column names are matched case-insensitively, and missing columns are null. Timestamp strings must be
    valid and formatted exactly as ``yyyy-MM-dd HH:mm:ss``.
    """
    source_columns = {name.lower(): (name, dtype) for name, dtype in batch.dtypes}

    def cast_column(name: str, dtype: str) -> Column:
        source_name, source_dtype = source_columns.get(name, ("NULL", "void"))
        is_timestamp_string = (source_dtype, dtype) == ("string", "timestamp_ntz")
        return (
            parse_timestamp(source_name)
            if is_timestamp_string
            else F.expr(f"CAST({source_name} AS {dtype})")
        )

    return batch.select(
        *(
            cast_column(name, dtype).alias(name)
            for name, dtype in OUTAGE_COLUMNS.items()
        )
    )


def preview_merge(staged: DataFrame, outages: DataFrame) -> DataFrame:
    """Classify each staged row as ``insert``, ``update``, ``unchanged`` or ``ambiguous``."""
    incoming = (
        staged.filter(F.col("objectid").isNotNull())
        .groupBy("objectid")
        .agg(
            F.count("*").alias("sent_rows"),
            F.first(F.struct(*_COMPARED_COLUMNS)).alias("sent"),
        )
    )
    diffs = (
        lookup_join(outages, incoming, ["objectid"], "inner")
        .groupBy("objectid", "sent_rows")
        .agg(
            F.count("*").alias("stored_rows"),
            *(
                F.expr(f"bool_or({name} IS DISTINCT FROM sent.{name}) AS {name}")
                for name in _COMPARED_COLUMNS
            ),
        )
        .withColumn(
            "changed",
            F.concat_ws(
                ",", *(F.when(F.expr(name), name) for name in _COMPARED_COLUMNS)
            ),
        )
    )
    action = (
        F.when(F.col("stored_rows").isNull(), "insert")
        .when(F.col("sent_rows") > 1, "ambiguous")
        .when(F.col("changed") == "", "unchanged")
        .otherwise("update")
    )
    return lookup_join(staged.select("objectid"), diffs, ["objectid"]).select(
        "objectid",
        action.alias("action"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        F.when(F.col("sent_rows") == 1, F.col("changed"))
        .otherwise("")
        .alias("changed_columns"),
    )


def compute_outage_deltas(
    outages: DataFrame, updates: DataFrame, inserts: DataFrame
) -> DataFrame:
    """Return the outage-side rows of the join whose count a merge changes, with the net change as ``delta``."""
    before = lookup_join(
        outages.select(*OUTAGE_COLUMNS),
        updates.select("objectid"),
        ["objectid"],
        "left_semi",
    )
    after = apply_updates(before, updates, "objectid").unionByName(inserts)
    return (
        stage_outages(after)
        .withColumn("delta", F.lit(1))
        .union(stage_outages(before).withColumn("delta", F.lit(-1)))
        .groupBy(*JOINED_OUTAGE_COLUMNS)
        .agg(F.sum("delta").alias("delta"))
        .filter(F.col("delta") != 0)
    )


def compute_joined_deltas(
    outage_deltas: DataFrame, staged_weather: DataFrame
) -> DataFrame:
    """Propagate the output of ``compute_outage_deltas`` to a ``delta`` per distinct joined row.

    Duplicate weather rows are aggregated to a count first, so only distinct rows are joined.
    """
    weather_counts = staged_weather.groupBy("incident_id", *MEASURES).agg(
        F.count("*").alias("copies")
    )
    return fan_out_join(outage_deltas, weather_counts, "incident_id").select(
        *JOINED_OUTAGE_COLUMNS,
        *MEASURES,
        (F.col("delta") * F.coalesce("copies", F.lit(1))).alias("delta"),
    )


def apply_row_deltas(df: DataFrame, deltas: DataFrame) -> DataFrame:
    """Adjust each row's count in ``df`` by its ``delta``, re-aggregating only existing rows whose delta is negative."""
    row_struct = F.struct(*df.columns).alias("row")
    existing_rows = df.select(row_struct)
    row_deltas = deltas.select(row_struct, "delta")
    negative_deltas = row_deltas.filter("delta < 0")
    affected_rows = (
        semi_join(existing_rows, negative_deltas, ["row"])
        .withColumn("delta", F.lit(1))
        .union(row_deltas)
    )
    net_counts = affected_rows.groupBy("row").agg(F.sum("delta").alias("copies"))
    rebuilt_rows = explode_range(net_counts, "copy", "1", "copies").select("row")
    return (
        anti_join(existing_rows, negative_deltas, ["row"])
        .union(rebuilt_rows)
        .select("row.*")
    )


def merge_change_log(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview a merge, reporting the action and the changed columns for each batch record."""
    staged = stage_batch(read_input(spark, inputs, "outage_batch"))
    return preview_merge(staged, read_input(spark, inputs, "outage_data"))
