"""Reconstruct the outage history that upserts overwrite: versions, presence changes and actual clear times."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.clock import seconds_between, to_epoch_seconds
from stormledger.functions.numbers import lenient_count
from stormledger.functions.outages import or_unknown
from stormledger.functions.rows import stack
from stormledger.operators.joins import lookup_join
from stormledger.operators.running import exact_median
from stormledger.operators.series import explode_range
from stormledger.plans.polls.sightings import build_poll_calendar, get_outage_snapshots
from stormledger.sources.inputs import Inputs, read_input
from stormledger.sources.scratch import materialize

# A change in any of these columns starts a new version of an outage.
TRACKED_COLUMNS = (
    "incidentid",
    "estimatedrestoredate",
    "cause",
    "impactedcustomers",
    "outagestatus",
)


def _poll_order_window() -> WindowSpec:
    return Window.partitionBy("objectid").orderBy("polled_at")


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, merging an outage's consecutive snapshots with identical tracked columns."""
    poll_window = _poll_order_window()
    state = F.struct(*TRACKED_COLUMNS)
    flagged_snapshots = snapshots.withColumns(
        {
            "is_change": ~state.eqNullSafe(F.lag(state).over(poll_window)),
            "position": F.row_number().over(poll_window),
            "total": F.count("*").over(
                poll_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    next_position = F.coalesce(F.lead("position").over(poll_window), F.col("total") + 1)
    return flagged_snapshots.filter("is_change").select(
        "objectid",
        F.row_number().over(poll_window).alias("version"),
        F.col("polled_at").alias("valid_from"),
        F.lead("polled_at").over(poll_window).alias("valid_to"),
        *TRACKED_COLUMNS,
        (next_position - F.col("position")).alias("sightings"),
    )


def detect_presence_changes(features: DataFrame) -> DataFrame:
    """Return one row per outage and poll at which it appeared, vanished or returned."""
    poll_window = _poll_order_window()
    snapshots = lookup_join(
        get_outage_snapshots(features, "county", "outagestatus"),
        build_poll_calendar(features),
        ["polled_at"],
    )
    snapshots = snapshots.withColumns(
        {
            "poll_before": F.lag("poll").over(poll_window),
            "poll_after": F.lead("poll").over(poll_window),
        }
    )

    change_types = {
        "appeared": {"at": "polled_at", "happens": "poll_before IS NULL"},
        "returned": {"at": "polled_at", "happens": "poll_before < poll - 1"},
        "vanished": {
            "at": "next_polled_at",
            "happens": "poll_after IS DISTINCT FROM poll + 1",
        },
    }
    return (
        snapshots.select(
            "objectid", "county", "outagestatus", stack("change_type", change_types)
        )
        .filter("happens AND at IS NOT NULL")
        .selectExpr(
            "objectid", "at AS polled_at", "change_type", "county", "outagestatus"
        )
    )


def _with_cleared_at(outages: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``last_poll`` and ``cleared_at``, the time of the first poll after an outage's ``last_seen``."""
    return lookup_join(
        outages, calendar.toDF("last_seen", "last_poll", "cleared_at"), ["last_seen"]
    )


def summarize_lifecycles(features: DataFrame) -> DataFrame:
    """Return one row per outage with its time in the feed, peak customer count and clear time."""
    calendar = build_poll_calendar(features)
    outages = (
        get_outage_snapshots(features, "impactedcustomers", "outagestatus")
        .withColumn("customers", lenient_count("impactedcustomers"))
        .groupBy("objectid")
        .agg(
            F.min("polled_at").alias("first_seen"),
            F.max("polled_at").alias("last_seen"),
            F.count("*").alias("sightings"),
            F.max("customers").alias("peak_customers"),
            F.max_by(
                "polled_at", F.struct("customers", -to_epoch_seconds("polled_at"))
            ).alias("peak_at"),
            or_unknown("max_by(outagestatus, polled_at)").alias("last_status"),
        )
    )
    first_polls = calendar.select(
        F.col("polled_at").alias("first_seen"), F.col("poll").alias("first_poll")
    )
    return _with_cleared_at(
        lookup_join(outages, first_polls, ["first_seen"]), calendar
    ).select(
        "objectid",
        "first_seen",
        "last_seen",
        "sightings",
        (F.col("last_poll") - F.col("first_poll") + 1 - F.col("sightings")).alias(
            "absences"
        ),
        "cleared_at",
        seconds_between("first_seen", "cleared_at").alias("listed_seconds"),
        "peak_customers",
        "peak_at",
        "last_status",
    )


def evaluate_restoration_estimates(features: DataFrame) -> DataFrame:
    """Compute per-utility error metrics for first restoration estimates against actual clear times."""
    outages = (
        get_outage_snapshots(features, "estimatedrestoredate", "utilitycompany")
        .groupBy("objectid")
        .agg(
            F.max("polled_at").alias("last_seen"),
            F.expr(
                "min_by(estimatedrestoredate, IF(estimatedrestoredate IS NULL, NULL, polled_at)) AS estimate"
            ),
            or_unknown("max_by(utilitycompany, polled_at)").alias("utility_company"),
        )
    )
    error_counts = materialize(
        _with_cleared_at(outages, build_poll_calendar(features))
        .filter(F.col("cleared_at").isNotNull())
        .groupBy(
            "utility_company",
            (to_epoch_seconds("cleared_at") - F.floor(F.col("estimate") / 1000)).alias(
                "error"
            ),
        )
        .agg(F.count("*").alias("outages")),
        "estimate-errors",
    )
    estimated_count_sql = "sum(IF(error IS NULL, 0, outages))"
    utility_metrics = error_counts.groupBy("utility_company").agg(
        *sql(
            "sum(outages) AS cleared",
            f"{estimated_count_sql} AS estimated",
            "sum(IF(error <= 0, outages, 0)) AS on_time",
            f"try_divide(sum(abs(double(error)) * outages), {estimated_count_sql}) AS mean_abs_error_seconds",
        )
    )
    non_null_errors = error_counts.filter("error IS NOT NULL")
    medians = exact_median(
        non_null_errors, ["utility_company"], "error", "outages", "median_error_seconds"
    )
    return utility_metrics.join(medians, "utility_company", "left")


def build_restoration_curve(features: DataFrame) -> DataFrame:
    """Return outage and customer counts for every county at every poll, filling gaps with zeros."""
    calendar = build_poll_calendar(features).drop("next_polled_at")
    totals = (
        get_outage_snapshots(features, "county", "impactedcustomers")
        .groupBy(or_unknown("county").alias("county"), "polled_at")
        .agg(
            F.count("*").alias("outages"),
            F.sum(lenient_count("impactedcustomers")).alias("customers"),
        )
    )
    indexed_totals = lookup_join(
        totals, calendar.withColumnRenamed("poll", "listed_in"), ["polled_at"]
    ).drop("polled_at")

    # Each row's span covers the gap until the county's next row; the first also covers all earlier polls.
    county_window = Window.partitionBy("county").orderBy("listed_in")
    spans = indexed_totals.withColumns(
        {
            "first_poll": F.when(F.row_number().over(county_window) == 1, 1).otherwise(
                F.col("listed_in")
            ),
            "last_poll": F.coalesce(
                F.lead("listed_in").over(county_window) - 1,
                calendar.agg(F.max("poll")).scalar(),
            ),
        }
    )
    curve = (
        explode_range(spans, "poll", "first_poll", "last_poll")
        .withColumns(
            {
                name: F.expr(f"IF(poll = listed_in, {name}, 0)")
                for name in ("outages", "customers")
            }
        )
        .withColumn(
            "before",
            F.lag("customers").over(Window.partitionBy("county").orderBy("poll")),
        )
    )
    return lookup_join(curve, calendar, ["poll"]).select(
        "county",
        "polled_at",
        "outages",
        "customers",
        (F.col("customers") - F.col("before")).alias("customers_change"),
    )


def poll_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Convert the feeds' full snapshots into a change feed of outages that appear, vanish or return."""
    return detect_presence_changes(read_input(spark, inputs, "outage_features"))


def outage_lifecycles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Derive each outage's lifecycle from the polls: first seen, peak customer count and clear time."""
    return summarize_lifecycles(read_input(spark, inputs, "outage_features"))


def restore_estimate_accuracy(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Evaluate each utility's first restoration estimates against when outages actually left the feed."""
    return evaluate_restoration_estimates(read_input(spark, inputs, "outage_features"))


def customers_out_timeline(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the restoration curve: outages and customers without power per county at every poll."""
    return build_restoration_curve(read_input(spark, inputs, "outage_features"))
