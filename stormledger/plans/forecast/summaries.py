"""Dashboard summaries of the county forecast, by county and by hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.measures import build_measure_columns, unpivot_measures
from stormledger.functions.numbers import safe_corr
from stormledger.functions.risk import RISK_RULES
from stormledger.functions.rows import create_single_row_df
from stormledger.operators.running import with_rank
from stormledger.plans.forecast.persistence import forecast_counties
from stormledger.plans.forecast.series import read_first_weather
from stormledger.schemas import MEASURES
from stormledger.sources.inputs import Inputs


def summarize_county_hours(forecast: DataFrame) -> DataFrame:
    """Count each county's forecast hours, flagged hours and the hours in which each risk rule fires."""
    return forecast.groupBy("county").agg(
        *sql("count(*) AS forecast_hours", "count_if(forecast_outage) AS outage_hours"),
        *(
            F.expr(f"count_if({rule.fires}) AS {rule.name}_hours")
            for rule in RISK_RULES
        ),
    )


def rank_counties(county_hours: DataFrame) -> DataFrame:
    """Rank ``summarize_county_hours`` output by total rule hours and append a totals row with null county and rank."""
    rule_hours = F.expr(" + ".join(f"{rule.name}_hours" for rule in RISK_RULES))
    ranked = with_rank(
        county_hours.withColumn("rule_hours", rule_hours), "rule_hours", "county_rank"
    ).drop("rule_hours")
    total_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in county_hours.columns
        if name != "county"
    )
    return ranked.unionByName(
        county_hours.selectExpr(*total_exprs), allowMissingColumns=True
    )


def build_coverage_timeline(forecast: DataFrame) -> DataFrame:
    """Count covered and flagged counties per forecast hour, with a running total of flagged hours.

    The unpartitioned window stays small because it receives only distinct hours, 8,760 per year.
    """
    cumulative_window = Window.orderBy("ds").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        forecast.groupBy(F.col("ds").cast("timestamp_ntz").alias("ds"))
        .agg(
            F.count("*").alias("counties"),
            F.count_if("forecast_outage").alias("flagged_counties"),
        )
        .withColumn(
            "cumulative_outage_hours", F.sum("flagged_counties").over(cumulative_window)
        )
    )


def compute_outage_correlations(series: DataFrame) -> DataFrame:
    """Correlate each measure of an hourly series with its outage count, per county and pooled (null county)."""
    correlations = series.rollup("county").agg(
        *build_measure_columns("count({0})", "{0}_hours"),
        *(safe_corr(name, "outages").alias(name) for name in MEASURES),
    )
    # A rollup emits no grand total for empty input, so zero-count defaults ensure the pooled rows exist.
    default_rows = create_single_row_df(series.sparkSession).select(
        unpivot_measures(hours="0")
    )
    return (
        correlations.select(
            "county", unpivot_measures(hours="{0}_hours", correlation="{0}")
        )
        .unionByName(default_rows, allowMissingColumns=True)
        .groupBy("county", "measure")
        .agg(F.max("hours").alias("hours"), F.max("correlation").alias("correlation"))
    )


def forecast_outage_timeline(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how many counties the forecast covers and flags in each hour."""
    return build_coverage_timeline(forecast_counties(read_first_weather(spark, inputs)))
