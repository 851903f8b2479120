"""Weather lookups for outages: at the start time, over the preceding 24 hours, and from the nearest reading."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_hour_to_day,
    from_epoch_hour,
    from_epoch_seconds,
    to_epoch_day,
    to_epoch_hour,
    to_epoch_seconds,
)
from stormledger.functions.geo import (
    EARTH_RADIUS_M,
    GRID_STEPS_PER_DEGREE,
    great_circle_metres,
    to_grid_index,
)
from stormledger.functions.numbers import NAN_TO_NULL_SQL, is_finite
from stormledger.operators.joins import (
    force_shuffle_join,
    lookup_join,
    semi_join,
    anti_join,
    split_by_bloom_filter,
)
from stormledger.plans.weather.readings import (
    POINT_KEYS,
    POINT_HOUR_KEYS,
    get_latest_readings,
    snap_to_grid,
)
from stormledger.schemas import MEASURES
from stormledger.sources.inputs import Inputs, read_input

# Outage columns copied to each weather row.
ENRICHED_OUTAGE_COLUMNS = (
    "objectid",
    "incident_id",
    "start_time",
    "latitude",
    "longitude",
)

ANTECEDENT_HOURS = 24
NEAREST_WITHIN_METRES = 40_000
NEAREST_WITHIN_HOURS = 3

_MAX_SCAN_RANGES = 32
_START_COLUMNS = ("start_time", "latitude", "longitude")
_WRAPPED_POINT_KEYS = ("grid_y", "meridian")
_MERIDIANS = 360 * GRID_STEPS_PER_DEGREE


def _has_start_and_location() -> Column:
    return F.col("start_time").isNotNull() & is_finite("latitude", "longitude")


def find_pending_outages(outages: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the distinct outages that have an id, a start time and a location, but no weather row yet."""
    eligible_outages = outages.filter(
        F.col("objectid").isNotNull() & _has_start_and_location()
    ).select(*ENRICHED_OUTAGE_COLUMNS)
    return anti_join(eligible_outages, weather, ["objectid"]).distinct()


def _build_day_range_filter(days: list[int]) -> Column:
    """Build a pushdown predicate on raw ``observed_at`` that covers these epoch days with a bounded number of ranges."""
    days = sorted(days) or [0]
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day > prev_day + 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SCAN_RANGES - 1]
    )
    bounds = [days[0], *(day for gap in largest_gaps for day in gap), days[-1]]
    predicate = F.lit(False)
    observed_at = F.col("observed_at")
    for first_day, last_day in zip(bounds[::2], bounds[1::2]):
        start, end = (
            from_epoch_seconds(str(day * SECONDS_PER_DAY))
            for day in (first_day, last_day + 1)
        )
        predicate |= (observed_at >= start) & (observed_at < end)
    return predicate


def lookup_weather_at_start(outages: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add the measures at each outage's grid point and start hour, dropping outages without a reading.

    The archive scan is pruned to the outages' days, then Bloom-filtered on their grid points and hours.
    This avoids shuffling the whole archive even when the backlog is too large to broadcast.
    """
    hourly = hourly.filter(
        _build_day_range_filter(
            outages.agg(F.collect_set(to_epoch_day("start_time"))).first()[0]
        )
    )
    snapped_outages = outages.select("*", *snap_to_grid("start_time"))
    candidate_readings, _ = split_by_bloom_filter(
        hourly.select("*", *snap_to_grid("observed_at")),
        snapped_outages,
        POINT_HOUR_KEYS,
    )
    matched_readings = semi_join(candidate_readings, snapped_outages, POINT_HOUR_KEYS)
    enriched_outages = lookup_join(
        snapped_outages,
        get_latest_readings(matched_readings, usable=NAN_TO_NULL_SQL),
        POINT_HOUR_KEYS,
        "inner",
    )
    return enriched_outages.select(*outages.columns, *MEASURES)


def _join_readings_in_range(
    probes: DataFrame, readings: DataFrame, point_keys: tuple[str, ...]
) -> DataFrame:
    """Range join each probe row to its grid point's readings from ``first_hour`` to ``last_hour`` inclusive.

    The day is part of the join key, so each row matches a day or two of readings, not the point's full history.
    """
    days = F.sequence(epoch_hour_to_day("first_hour"), epoch_hour_to_day("last_hour"))
    joined = lookup_join(
        probes.withColumn("day", F.explode(days)),
        force_shuffle_join(readings).withColumn("day", epoch_hour_to_day("hour")),
        [*point_keys, "day"],
        "inner",
    )
    return joined.filter("hour BETWEEN first_hour AND last_hour")


def aggregate_antecedent_weather(outages: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute weather extremes and total precipitation over the 24 hours ending with each outage's start hour."""
    window_keys = [*POINT_KEYS, "last_hour"]
    snapped_outages = outages.select(
        "objectid", "start_time", *snap_to_grid("start_time")
    ).withColumnRenamed("hour", "last_hour")
    probes = (
        snapped_outages.select(*window_keys)
        .distinct()
        .withColumn("first_hour", F.col("last_hour") - (ANTECEDENT_HOURS - 1))
    )
    summaries = (
        _join_readings_in_range(probes, readings, POINT_KEYS)
        .groupBy(*window_keys)
        .agg(
            F.count("*").alias("readings"),
            F.max("windspeed_kph").alias("max_windspeed_kph"),
            F.sum("precip_mm").alias("total_precip_mm"),
            F.min("temperature_c").alias("min_temperature_c"),
            F.max("temperature_c").alias("max_temperature_c"),
            F.min("pressure_hpa").alias("min_pressure_hpa"),
        )
    )
    return (
        lookup_join(snapped_outages, summaries, window_keys)
        .drop(*window_keys)
        .fillna({"readings": 0})
    )


def _explode_nearby_grid_points(locations: DataFrame) -> DataFrame:
    """Explode each location into one row per ``grid_y`` and ``meridian`` in the bounding box of its ``radius``.

    Meridians wrap at the date line, and a circle that contains a pole covers all of them. A latitude
    beyond a pole wraps to the opposite side of that pole.
    """

    def build_grid_range_sql(centre: str, half_width: str) -> str:
        lower, upper = (
            f"({centre} {sign} {half_width}) * {GRID_STEPS_PER_DEGREE}" for sign in "-+"
        )
        return f"explode(sequence(ceil({lower}), floor({upper})))"

    circles = locations.selectExpr(
        "*",
        "cos(radians(latitude)) AS cosine",
        f"(radius + 1) / {EARTH_RADIUS_M}D AS angle",
    )
    bounding_boxes = circles.selectExpr(
        "*",
        "degrees(atan2(sin(radians(latitude)), abs(cosine))) AS north",
        "pmod(longitude + IF(cosine < 0, 180, 0), 360) AS east",
        "IF(abs(cosine) > sin(angle), degrees(asin(try_divide(sin(angle), abs(cosine)))), 180) AS half_width",
    )
    return (
        bounding_boxes.selectExpr(
            "*", build_grid_range_sql("east", "half_width") + " AS unwrapped"
        )
        .selectExpr("*", build_grid_range_sql("north", "degrees(angle)") + " AS grid_y")
        .selectExpr(
            *locations.columns, "grid_y", f"pmod(unwrapped, {_MERIDIANS}) AS meridian"
        )
    )


def _metres_to_grid_point() -> Column:
    grid_coordinates = (
        f"{key} / {GRID_STEPS_PER_DEGREE}" for key in _WRAPPED_POINT_KEYS
    )
    return F.floor(
        great_circle_metres("latitude", "longitude", *grid_coordinates) + 0.5
    )


def _find_nearest_within_radius(
    outage_starts: DataFrame, complete_readings: DataFrame
) -> DataFrame:
    """Return the nearest complete reading within each outage start's time window and ``radius`` as ``best``.

    Outage starts without a match are dropped.
    """
    probes = _explode_nearby_grid_points(outage_starts).withColumns(
        {
            "distance_m": _metres_to_grid_point(),
            "first_hour": F.ceil(to_epoch_seconds("start_time") / SECONDS_PER_HOUR)
            - NEAREST_WITHIN_HOURS,
            "last_hour": to_epoch_hour("start_time"),
        }
    )
    candidates = _join_readings_in_range(
        probes.filter("distance_m <= radius"), complete_readings, _WRAPPED_POINT_KEYS
    )
    sort_key = F.struct("distance_m", F.expr("-hour AS age"), "reading_id", *MEASURES)
    return candidates.groupBy(*_START_COLUMNS).agg(F.min(sort_key).alias("best"))


def lookup_nearest_weather(outages: DataFrame, readings: DataFrame) -> DataFrame:
    """Enrich each outage with the nearest complete reading within 40 km from the three hours before its start.

    Ties are broken by the latest reading, then the lowest ``reading_id``. A first pass searches only as far as
    the outage's own grid point, which matches nearly all outages. The rest fall back to the full radius.
    """
    complete_readings = readings.dropna(subset=MEASURES).withColumn(
        "meridian", F.pmod("grid_x", F.lit(_MERIDIANS))
    )
    outage_starts = (
        outages.filter(_has_start_and_location()).select(*_START_COLUMNS).distinct()
    )
    max_radius = F.lit(NEAREST_WITHIN_METRES)
    snapped_starts = outage_starts.withColumns(
        {"grid_y": to_grid_index("latitude"), "meridian": to_grid_index("longitude")}
    )
    starts_with_radius = snapped_starts.select(
        *_START_COLUMNS, F.least(_metres_to_grid_point(), max_radius).alias("radius")
    )
    # This filter makes both uses below require the same columns, so Spark reuses the shuffle exchange.
    initial_matches = _find_nearest_within_radius(
        starts_with_radius, complete_readings
    ).filter("best IS NOT NULL")
    fallback_matches = _find_nearest_within_radius(
        outage_starts.join(
            initial_matches, list(_START_COLUMNS), "left_anti"
        ).withColumn("radius", max_radius),
        complete_readings,
    )
    return lookup_join(
        outages, initial_matches.union(fallback_matches), _START_COLUMNS
    ).select(
        "objectid",
        "start_time",
        "best.reading_id",
        from_epoch_hour("-best.age").alias("observed_at"),
        "best.distance_m",
        *(f"best.{name}" for name in MEASURES),
    )


def outage_antecedent_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Enrich each outage with weather aggregates for the preceding 24 hours."""
    readings = get_latest_readings(read_input(spark, inputs, "weather_hourly"))
    return aggregate_antecedent_weather(
        read_input(spark, inputs, "outage_data"), readings
    )


def outage_nearest_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Enrich each outage with the nearest recent complete reading, to cover gaps in the archive."""
    readings = get_latest_readings(read_input(spark, inputs, "weather_hourly"))
    return lookup_nearest_weather(read_input(spark, inputs, "outage_data"), readings)
