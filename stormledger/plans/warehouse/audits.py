"""Audits of the two stored tables: join fan-out, column profiles and row-level validation rules."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.geo import has_valid_location
from stormledger.functions.numbers import NAN_TO_NULL_SQL, parse_count
from stormledger.functions.outages import UNKNOWN, is_unplanned
from stormledger.functions.rows import create_single_row_df, stack
from stormledger.operators.checks import find_duplicate_values
from stormledger.operators.joins import lookup_join, semi_join
from stormledger.plans.warehouse.models import count_rows_per_incident
from stormledger.sources.inputs import Inputs, read_input
from stormledger.sources.scratch import materialize


def audit_fan_out(outages: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each incident's join input and output row counts, with a ``finding`` that classifies the match."""
    finding_sql = """CASE WHEN weather_rows = 0 THEN 'no_weather'
                      WHEN outage_rows = 0 THEN IF(filtered_rows > 0, 'filtered_outage', 'orphan_weather')
                      WHEN joined_rows = 1 THEN 'one_to_one'
                      ELSE 'fan_out' END AS finding"""
    return (
        count_rows_per_incident(outages, weather)
        .filter("incident_id IS NOT NULL AND outage_rows + weather_rows > 0")
        .selectExpr(
            "incident_id", "outage_rows", "weather_rows", "joined_rows", finding_sql
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null, placeholder and distinct counts for every column in a single scan.

    Values are unpivoted into one column per data type, so they are compared without being cast to strings.
    """
    dtypes = dict(df.dtypes)
    value_columns = {
        dtype: f"value_{index}"
        for index, dtype in enumerate(sorted({"string", *dtypes.values()}))
    }

    def build_value_exprs(name: str) -> dict[str, str]:
        value = NAN_TO_NULL_SQL.format(name) if dtypes[name] == "double" else name
        return {
            column: value if dtype == dtypes[name] else f"CAST(NULL AS {dtype})"
            for dtype, column in value_columns.items()
        }

    is_null = " AND ".join(f"{column} IS NULL" for column in value_columns.values())
    frequencies = (
        df.select(
            stack("column_name", {name: build_value_exprs(name) for name in dtypes})
        )
        .groupBy("column_name", *value_columns.values())
        .count()
        .selectExpr(
            "column_name",
            "count",
            f"{is_null} AS is_null",
            f"{value_columns['string']} AS text",
        )
    )
    # Add a zero count per column so that an empty table's columns still appear in the profile.
    zero_counts = create_single_row_df(df.sparkSession).select(
        F.explode(F.lit(list(dtypes))), *sql("0", "true", "NULL")
    )
    aggregations = sql(
        "sum(count) AS total_rows",
        "sum(IF(is_null, count, 0)) AS null_rows",
        f"sum(IF(text IN ('{UNKNOWN}', ''), count, 0)) AS placeholder_rows",
        "count_if(NOT is_null) AS distinct_values",
        "max(IF(is_null, 0, count)) AS top_value_rows",
    )
    return frequencies.union(zero_counts).groupBy("column_name").agg(*aggregations)


def with_rule_violations(outages: DataFrame) -> DataFrame:
    """Add a ``rules`` array of the validation rules that each stored outage violates (empty for valid rows).

    Duplicate ids are materialized first. There are usually few, so the join can avoid shuffling the outages.
    """
    duplicate_ids = materialize(
        find_duplicate_values(outages, "objectid"), "repeated-ids"
    )
    violation_conditions = {
        "null_objectid": F.col("objectid").isNull(),
        "repeated_objectid": F.col("n_records").isNotNull(),
        "null_incident_id": F.col("incident_id").isNull(),
        "null_start_time": F.col("start_time").isNull(),
        "ends_before_start": F.col("end_time") < F.col("start_time"),
        "bad_customers": parse_count("customers_affected").isNull(),
        "bad_location": ~has_valid_location().eqNullSafe(True),
    }
    violated_rules = F.array_compact(
        F.array(
            *(
                F.when(condition, name)
                for name, condition in violation_conditions.items()
            )
        )
    )
    flagged = lookup_join(
        outages,
        duplicate_ids.withColumnRenamed("unique_field", "objectid"),
        ["objectid"],
    )
    return flagged.select(*outages.columns, violated_rules.alias("rules"))


def find_rows_without_incident(outages: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the source rows that fail the not-null tests, with a suggested incident id where possible.

    ``known_ids`` counts the distinct incident ids on other rows with the same ``objectid``. If there is
    exactly one, it becomes the ``suggested_incident_id``.
    """
    sources = {"outage_data": outages.filter(is_unplanned()), "weather_data": weather}
    failing_dfs = (
        df.filter("incident_id IS NULL").selectExpr(
            f"'{name}' AS table_name", "objectid", "start_time"
        )
        for name, df in sources.items()
    )
    failing_rows = reduce(DataFrame.union, failing_dfs)
    id_pairs = outages.select("objectid", "incident_id").union(
        weather.select("objectid", "incident_id")
    )
    candidates = (
        semi_join(id_pairs.filter("incident_id != ''"), failing_rows, ["objectid"])
        .distinct()
        .groupBy("objectid")
        .agg(
            *sql(
                "count(*) AS known_ids",
                "IF(count(*) = 1, min(incident_id), NULL) AS suggested_incident_id",
            )
        )
    )
    with_suggestions = lookup_join(failing_rows, candidates, ["objectid"]).fillna(
        {"known_ids": 0}
    )
    return with_suggestions.select(
        *failing_rows.columns, "known_ids", "suggested_incident_id"
    )


def missing_incident_ids(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the stored rows that fail the blocking not-null tests and suggest their missing incident ids."""
    return find_rows_without_incident(
        read_input(spark, inputs, "outage_data"),
        read_input(spark, inputs, "weather_data"),
    )


def join_fanout_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile outages with weather per incident, reporting missing weather, orphan rows and join fan-out."""
    return audit_fan_out(
        read_input(spark, inputs, "outage_data"),
        read_input(spark, inputs, "weather_data"),
    )


def source_column_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile both stored tables: row, null, placeholder and distinct counts per column."""
    profiles = (
        profile_columns(read_input(spark, inputs, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("outage_data", "weather_data")
    )
    return reduce(DataFrame.union, profiles)
