"""Outage, incident and customer totals by county, utility and cause."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.functions.clock import seconds_between
from stormledger.functions.numbers import parse_count
from stormledger.functions.outages import (
    has_positive_duration,
    is_unplanned,
    or_unknown,
    parse_customer_count,
)
from stormledger.sources.inputs import Inputs, read_input

TOP_COUNTIES = 10
DRILLDOWN_COLUMNS = ("county", "utility_company", "cause")
QUANTILE_LEVELS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def rank_counties_by_impact(outages: DataFrame, top_n: int = TOP_COUNTIES) -> DataFrame:
    """Return each day's ``top_n`` counties by customers who lost power, with their share of the daily total."""
    daily_totals = (
        outages.filter(
            is_unplanned()
            & F.col("county").isNotNull()
            & F.col("start_time").isNotNull()
        )
        .groupBy(F.col("start_time").cast("date").alias("start_date"), "county")
        .agg(
            F.count("*").alias("outages"),
            F.count_distinct("incident_id").alias("incidents"),
            F.sum(parse_customer_count()).alias("customers"),
        )
    )
    rank_window = Window.partitionBy("start_date").orderBy(
        F.desc("customers"), F.desc("outages"), "county"
    )
    day_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return daily_totals.select(
        "start_date",
        F.row_number().over(rank_window).alias("county_rank"),
        "county",
        "outages",
        "incidents",
        "customers",
        F.try_divide("customers", F.sum("customers").over(day_window)).alias("share"),
    ).filter(F.col("county_rank") <= top_n)


def build_drilldown_cube(outages: DataFrame) -> DataFrame:
    """Compute exact totals for every grouping set of county, utility and cause, labeled by ``grouped_by``.

    Rows are pre-aggregated per incident, so the cube's eightfold expansion applies to incidents, not raw rows.
    """
    incidents = (
        outages.filter(is_unplanned())
        .withColumn("customers", parse_customer_count())
        .groupBy(*DRILLDOWN_COLUMNS, "incident_id")
        .agg(
            F.count("*").alias("outages"),
            F.sum("customers").alias("customers"),
            F.max("customers").alias("largest"),
        )
    )
    totals = incidents.cube(*DRILLDOWN_COLUMNS).agg(
        F.concat_ws(
            ",", *(F.when(F.grouping(name) == 0, name) for name in DRILLDOWN_COLUMNS)
        ).alias("grouped_by"),
        F.sum("outages").alias("outages"),
        F.count_distinct("incident_id").alias("incidents"),
        F.sum("customers").alias("customers"),
        F.max("largest").alias("max_customers"),
    )
    return totals.select(
        "grouped_by",
        *DRILLDOWN_COLUMNS,
        "outages",
        "incidents",
        "customers",
        "max_customers"
    )


def compute_size_quantiles(outages: DataFrame) -> DataFrame:
    """Estimate quantiles of affected customers and expected duration in seconds, per utility and overall (null utility)."""
    metrics = {
        "customers": parse_count("customers_affected"),
        "seconds": F.when(
            has_positive_duration(), seconds_between("start_time", "end_time")
        ),
    }
    group_cols = ("utility_company", "metric")
    summaries = (
        outages.filter(is_unplanned())
        .withColumns({"utility_company": or_unknown("utility_company"), **metrics})
        .unpivot("utility_company", list(metrics), "metric", "value")
        .filter(F.col("value").isNotNull())
        .groupingSets([group_cols, ["metric"]], *group_cols)
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(
                "value", list(QUANTILE_LEVELS.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_cols = (
        F.get("quantiles", index).alias(name)
        for index, name in enumerate(QUANTILE_LEVELS)
    )
    return summaries.select(*group_cols, "value_count", *quantile_cols)


def top_affected_counties(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the ten most affected counties of each day, by customers who lost power."""
    return rank_counties_by_impact(read_input(spark, inputs, "outage_data"))


def outage_drilldown_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report outage, incident and customer totals for every combination of dashboard filters."""
    return build_drilldown_cube(read_input(spark, inputs, "outage_data"))


def approx_outage_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate median and tail quantiles of outage size and expected duration, per utility and overall."""
    return compute_size_quantiles(read_input(spark, inputs, "outage_data"))
