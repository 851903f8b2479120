"""Evaluate the risk rules and alternative thresholds against observed outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.measures import unpivot_measures
from stormledger.functions.risk import RISK_RULES, RULE_BITS, triggered_rules_mask
from stormledger.functions.rows import create_single_row_df, stack
from stormledger.operators.running import (
    magnitude_bucket,
    running_sum,
    with_running_aggregates,
)
from stormledger.plans.forecast.persistence import HORIZON_HOURS
from stormledger.plans.risk.facts import read_labelled_readings
from stormledger.plans.warehouse.models import stage_outages, stage_weather
from stormledger.plans.weather.readings import POINT_KEYS
from stormledger.schemas import MEASURES
from stormledger.sources.inputs import Inputs, read_input
from stormledger.sources.scratch import materialize

_RULE_NAMES = [rule.name for rule in RISK_RULES]


def count_rule_combinations(outages: DataFrame, weather: DataFrame) -> DataFrame:
    """Count joined rows and incidents for each combination of rule outcomes.

    Both sides are pre-aggregated per incident and their counts multiplied, avoiding the row-level join.
    """
    incidents = (
        stage_outages(outages)
        .groupBy("incident_id")
        .agg(F.count("*").alias("outage_rows"))
    )
    rule_outcomes = (
        stage_weather(weather)
        .groupBy(
            "incident_id",
            *(F.expr(f"{rule.fires} AS {rule.name}") for rule in RISK_RULES),
        )
        .agg(
            *sql(
                "count(*) AS weather_rows",
                f"count_if(coalesce({', '.join(MEASURES)}) IS NULL) AS blank_rows",
            )
        )
    )
    missing_weather_defaults = {
        "weather_rows": 1,
        "blank_rows": 1,
        **dict.fromkeys(_RULE_NAMES, False),
    }
    aggregates = sql(
        "sum(outage_rows * weather_rows) AS joined_rows",
        "count(incident_id) AS incidents",
        "sum(outage_rows * blank_rows) AS without_weather",
    )
    joined = incidents.join(rule_outcomes, "incident_id", "left").fillna(
        missing_weather_defaults
    )
    # The unpartitioned window is safe: five rules produce at most 32 rows.
    return (
        joined.groupBy(*_RULE_NAMES)
        .agg(*aggregates)
        .selectExpr("*", "joined_rows / sum(joined_rows) OVER () AS share")
    )


def compute_confusion_matrices(labelled_readings: DataFrame) -> DataFrame:
    """Compute the confusion matrix for each rule and for ``any``, at lead times of 0 and 24 hours."""
    hour_of_day_window = f"OVER (PARTITION BY {', '.join(POINT_KEYS)}, pmod(hour, {HORIZON_HOURS}) ORDER BY hour)"
    lagged_mask_sql = f"IF(lag(hour) {hour_of_day_window} = hour - {HORIZON_HOURS}, lag(fired) {hour_of_day_window}, NULL)"
    outcome_counts = (
        labelled_readings.select(
            *POINT_KEYS,
            "hour",
            F.expr("outages > 0 AS positive"),
            triggered_rules_mask().alias("fired"),
        )
        .selectExpr("positive", "fired", f"{lagged_mask_sql} AS fired_before")
        .groupBy("positive", "fired", "fired_before")
        .count()
    )
    # A zero-count placeholder ensures the scorecard has all twelve rows even when the input is empty.
    placeholder_row = create_single_row_df(labelled_readings.sparkSession).selectExpr(
        "0 AS count"
    )
    masks = RULE_BITS | {"any": sum(RULE_BITS.values())}
    outcome_conditions = {
        "hits": "fires AND positive",
        "false_alarms": "fires AND NOT positive",
        "misses": "NOT fires AND positive",
        "quiet": "NOT fires AND NOT positive",
    }
    return (
        outcome_counts.unionByName(placeholder_row, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"explode(map(0, fired, {HORIZON_HOURS}, fired_before)) AS (lead_hours, bits)",
        )
        .select(
            "*",
            stack(
                "rule",
                {
                    name: {"fires": f"(bits & {mask}) != 0"}
                    for name, mask in masks.items()
                },
            ),
        )
        .groupBy("rule", "lead_hours")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in outcome_conditions.items()
            )
        )
        .selectExpr(
            "*",
            "try_divide(hits, hits + false_alarms) AS rule_precision",
            "try_divide(hits, hits + misses) AS rule_recall",
        )
    )


def sweep_thresholds(labelled_readings: DataFrame) -> DataFrame:
    """Count hits and false alarms using each distinct value of each measure as a threshold, in both directions.

    Counts come from cumulative sums over the distinct values, so readings are not rescanned per threshold.
    """
    value_counts = materialize(
        labelled_readings.select(unpivot_measures(threshold="{0}"), "outages")
        .groupBy("measure", "threshold")
        .agg(
            *sql(
                "count_if(outages > 0) AS hits", "count_if(outages = 0) AS false_alarms"
            )
        ),
        "threshold-counts",
    )
    count_columns = ("hits", "false_alarms")
    totals = value_counts.groupBy("measure").agg(
        *(F.expr(f"sum({name}) AS all_{name}") for name in count_columns),
        *(
            F.expr(
                f"sum({name}) FILTER (WHERE threshold IS NOT NULL) AS possible_{name}"
            )
            for name in count_columns
        ),
    )
    cumulative_counts = with_running_aggregates(
        value_counts.filter(F.col("threshold").isNotNull()),
        keys=["measure"],
        order=["threshold"],
        bucket=magnitude_bucket("threshold"),
        columns={f"{name}_up_to": running_sum(name) for name in count_columns},
    )
    directions = {
        "above": {name: f"possible_{name} - {name}_up_to" for name in count_columns},
        "below": {name: f"{name}_up_to - {name}" for name in count_columns},
    }
    thresholds = cumulative_counts.join(totals, "measure").select(
        "measure",
        "threshold",
        "all_hits",
        "all_false_alarms",
        stack("direction", directions),
    )
    return thresholds.select(
        "measure",
        "direction",
        "threshold",
        *count_columns,
        F.try_divide("hits", "all_hits").alias("hit_rate"),
        F.try_divide("false_alarms", "all_false_alarms").alias("false_alarm_rate"),
    )


def risk_factor_impact(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the rule combinations triggered when outages began, including outages that triggered no rule."""
    return count_rule_combinations(
        read_input(spark, inputs, "outage_data"),
        read_input(spark, inputs, "weather_data"),
    )


def risk_rule_scorecard(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each rule and the combined flag against observed outages at lead times of 0 and 24 hours."""
    return compute_confusion_matrices(read_labelled_readings(spark, inputs))


def risk_threshold_sweep(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report hits and false alarms for every candidate threshold of every measure, to help tune the risk rules."""
    return sweep_thresholds(read_labelled_readings(spark, inputs))
