"""Daily warnings per county, based on the weather provider's forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions import sql
from stormledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    seconds_between,
    to_epoch_day,
)
from stormledger.functions.geo import to_grid_index
from stormledger.functions.outages import is_unplanned
from stormledger.operators.joins import lookup_join, semi_join
from stormledger.operators.polygons import with_bounding_boxes
from stormledger.plans.places.zones import with_zone
from stormledger.plans.weather.outlooks import newest_entries, explode_outlooks
from stormledger.plans.weather.readings import POINT_KEYS

RUN_HOUR = 12


def build_county_warnings(
    outlooks: DataFrame, zones: DataFrame, outages: DataFrame
) -> DataFrame:
    """Summarize at-risk zones per daily run and county: risk hours, customers and prior unplanned outages.

    Zones are pre-aggregated by grid point and county before joining to runs, avoiding fan-out at dense points.
    """
    at_risk_points = lookup_join(
        _aggregate_zones(zones, outages),
        _get_risky_hours(outlooks),
        POINT_KEYS,
        "inner",
    )
    past_outages_sql = "aggregate(filter(history, day -> day.first_run <= run), 0L, (total, day) -> total + day.outages)"
    totals = at_risk_points.groupBy("county", "run").agg(
        *sql(
            "sum(zones) AS zones",
            "sum(customers) AS customers",
            f"sum({past_outages_sql}) AS past_outages",
        )
    )
    risk_hours = (
        at_risk_points.select("county", "run", F.explode("hours").alias("ds"))
        .groupBy("county", "run")
        .agg(*sql("min(ds) AS first_ds", "count(DISTINCT ds) AS risk_hours"))
    )
    return risk_hours.join(totals, ["county", "run"]).select(
        from_epoch_seconds(
            f"bigint(run) * {SECONDS_PER_DAY} + {RUN_HOUR * SECONDS_PER_HOUR}"
        ).alias("run_at"),
        *("county", "first_ds", "risk_hours", "zones", "customers", "past_outages"),
        F.expr(
            "lag(run) OVER (PARTITION BY county ORDER BY run) IS DISTINCT FROM run - 1 AS is_new"
        ),
    )


def _get_risky_hours(outlooks: DataFrame) -> DataFrame:
    """Collect the at-risk ``hours`` in the next 24 hours for each grid point and ``run`` (an epoch day).

    Uses the latest forecast issued as of the run. Each valid time falls 1 to 24 hours after at most
    one run, so entries are not duplicated across runs.
    """
    entries = (
        explode_outlooks(outlooks)
        .withColumn("run", to_epoch_day(f"ds - INTERVAL {RUN_HOUR + 1} HOURS"))
        .withColumn(
            "run_at",
            from_epoch_seconds(
                f"bigint(run) * {SECONDS_PER_DAY} + {RUN_HOUR * SECONDS_PER_HOUR}"
            ),
        )
        .filter(
            (F.col("issued_at") <= F.col("run_at"))
            & (seconds_between("run_at", "ds") <= SECONDS_PER_DAY)
        )
    )
    flagged = newest_entries(entries).filter("forecast_outage")
    risk_hours = flagged.groupBy(
        to_grid_index("latitude").alias("grid_y"),
        to_grid_index("longitude").alias("grid_x"),
        "run",
    ).agg(F.collect_set("ds").alias("hours"))
    return semi_join(
        risk_hours, outlooks.select(to_epoch_day("issued_at").alias("run")), ["run"]
    )


def _aggregate_zones(zones: DataFrame, outages: DataFrame) -> DataFrame:
    """Aggregate zones and customers per grid point and county, with outage counts by first subsequent run."""
    gridded_zones = with_bounding_boxes(zones.filter("county IS NOT NULL")).select(
        to_grid_index("(min_latitude + max_latitude) / 2").alias("grid_y"),
        to_grid_index("(min_longitude + max_longitude) / 2").alias("grid_x"),
        *("county", "zone_id", "customers_served"),
    )
    outage_counts = (
        with_zone(
            outages.filter(is_unplanned() & F.col("start_time").isNotNull()), zones
        )
        .groupBy(
            "zone_id",
            to_epoch_day(f"start_time + INTERVAL {24 - RUN_HOUR} HOURS").alias(
                "first_run"
            ),
        )
        .agg(F.count("*").alias("outages"))
    )
    history = lookup_join(
        outage_counts, gridded_zones.drop("customers_served"), ["zone_id"], "inner"
    ).drop("zone_id")
    return (
        gridded_zones.unionByName(history, allowMissingColumns=True)
        .groupBy(*POINT_KEYS, "county", "first_run")
        .agg(
            *sql(
                "count(zone_id) AS zones",
                "sum(customers_served) AS customers",
                "sum(outages) AS outages",
            )
        )
        .groupBy(*POINT_KEYS, "county")
        .agg(
            *sql("sum(zones) AS zones", "coalesce(sum(customers), 0) AS customers"),
            F.collect_list(F.struct("first_run", "outages")).alias("history"),
        )
    )
