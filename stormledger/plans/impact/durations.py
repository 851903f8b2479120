"""Impact metrics based on the expected duration of outages.

Each outage is converted to start and end events, and running sums over the events give the open outages
at any point in time. A month-long outage therefore costs no more to process than a short one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    from_epoch_hour,
    from_epoch_seconds,
    to_epoch_seconds,
)
from stormledger.functions.outages import (
    has_positive_duration,
    is_unplanned,
    or_unknown,
    parse_customer_count,
)
from stormledger.functions.rows import stack
from stormledger.operators.running import running_sum, with_running_aggregates
from stormledger.operators.series import explode_range
from stormledger.sources.inputs import Inputs, read_input


def _get_outage_intervals(outages: DataFrame, group_col: Column) -> DataFrame:
    """Return unplanned, positive-duration outages as ``group_col``, ``customers`` and epoch-second ``begins`` and ``ends``."""
    return outages.filter(is_unplanned() & has_positive_duration()).select(
        group_col,
        parse_customer_count().alias("customers"),
        to_epoch_seconds("start_time").alias("begins"),
        to_epoch_seconds("end_time").alias("ends"),
    )


def compute_customer_hours(outages: DataFrame) -> DataFrame:
    """Compute, per county and clock hour, the number of outages overlapping the hour and the customer-hours lost."""
    # Count each outage in whole hours, then subtract the seconds of its first and last hour that it does not cover.
    events = {
        "first": {
            "at": f"floor(begins / {SECONDS_PER_HOUR})",
            "opened": "1",
            "spared": f"pmod(begins, {SECONDS_PER_HOUR})",
        },
        "last": {
            "at": f"ceil(ends / {SECONDS_PER_HOUR}) - 1",
            "opened": "0",
            "spared": f"pmod(-ends, {SECONDS_PER_HOUR})",
        },
        "after": {
            "at": f"ceil(ends / {SECONDS_PER_HOUR})",
            "opened": "-1",
            "spared": "0L",
        },
    }
    deltas = (
        _get_outage_intervals(outages, or_unknown("county").alias("county"))
        .select("county", "customers", stack("event", events))
        .groupBy("county", "at")
        .agg(
            *sql(
                "sum(opened) AS opened",
                "sum(opened * customers) AS cut_off",
                "sum(spared * customers) AS spared",
            )
        )
    )
    over_clause = "OVER (PARTITION BY county ORDER BY at)"
    running_totals = deltas.selectExpr(
        "*",
        f"sum(opened) {over_clause} AS open_outages",
        f"sum(cut_off) {over_clause} AS customers_out",
        f"lead(at) {over_clause} - 1 AS until",
    )
    return explode_range(
        running_totals.filter("open_outages > 0"), "hour", "at", "until"
    ).select(
        "county",
        from_epoch_hour("hour").alias("hour_start"),
        "open_outages",
        F.expr(
            f"(double(customers_out) * {SECONDS_PER_HOUR} - IF(hour = at, spared, 0)) / {SECONDS_PER_HOUR} AS customer_hours"
        ),
    )


def compute_concurrent_peaks(outages: DataFrame) -> DataFrame:
    """Compute each utility's peak concurrent outages and affected customers, and when each peak first occurred."""
    events = {
        "start": {"second": "begins", "opened": "1", "change": "customers"},
        "end": {"second": "ends", "opened": "-1", "change": "-customers"},
    }
    deltas = (
        _get_outage_intervals(
            outages, or_unknown("utility_company").alias("utility_company")
        )
        .select("utility_company", stack("event", events))
        .groupBy("utility_company", "second")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("change").alias("change"),
            F.max("opened").alias("has_start"),
        )
    )
    running_totals = with_running_aggregates(
        deltas,
        keys=["utility_company"],
        order=["second"],
        bucket=F.floor(F.col("second") / SECONDS_PER_HOUR),
        columns={"outages": running_sum("opened"), "customers": running_sum("change")},
    )
    peak_exprs = []
    for name in ("outages", "customers"):
        first_peak_time = f"min_by(second, struct(-{name}, second))"
        peak_exprs += [
            F.max(name).alias(f"peak_{name}"),
            from_epoch_seconds(first_peak_time).alias(f"peak_{name}_at"),
        ]
    return (
        running_totals.filter(F.col("has_start") == 1)
        .groupBy("utility_company")
        .agg(*peak_exprs)
    )


def compute_reliability_indices(outages: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute SAIFI, SAIDI, CAIDI and their underlying totals per county, matching names case-insensitively."""
    normalized_county = F.upper(F.trim("county")).alias("county")
    intervals = _get_outage_intervals(outages, normalized_county).selectExpr(
        "*", "double(customers) * (ends - begins) AS seconds"
    )
    return (
        intervals.unionByName(
            zones.select(normalized_county, "customers_served"),
            allowMissingColumns=True,
        )
        .filter(F.col("county").isNotNull())
        .groupBy("county")
        .agg(
            F.sum("customers_served").alias("customers_served"),
            F.coalesce(F.sum("customers"), F.lit(0)).alias("customers_interrupted"),
            F.coalesce(F.sum("seconds") / SECONDS_PER_MINUTE, F.lit(0.0)).alias(
                "customer_minutes"
            ),
        )
        .withColumns(
            {
                "saifi": F.try_divide("customers_interrupted", "customers_served"),
                "saidi": F.try_divide("customer_minutes", "customers_served"),
                "caidi": F.try_divide("customer_minutes", "customers_interrupted"),
            }
        )
    )


def hourly_customer_hours_lost(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report customer-hours without power per county and hour, allocating each outage over its expected duration."""
    return compute_customer_hours(read_input(spark, inputs, "outage_data"))


def concurrent_outage_peaks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each utility's peak concurrent outages and peak customers without power."""
    return compute_concurrent_peaks(read_input(spark, inputs, "outage_data"))


def county_reliability_indices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report interruptions and minutes without power per customer served, normalizing for county size."""
    return compute_reliability_indices(
        read_input(spark, inputs, "outage_data"),
        read_input(spark, inputs, "postal_zones"),
    )
