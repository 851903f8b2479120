"""Edge case tests for the column expressions. The malformed strings are synthetic."""

import math
from datetime import datetime

import pyarrow as pa
import pytest

from stormledger.functions.clock import (
    format_timestamp,
    from_epoch_millis,
    from_epoch_hour,
    parse_timestamp,
    to_epoch_hour,
)
from stormledger.functions.geo import EARTH_RADIUS_M, mercator_to_degrees, to_grid_index
from stormledger.functions.numbers import safe_corr, lenient_count, parse_count
from stormledger.functions.risk import at_risk, triggered_rules_mask, format_rule_names
from stormledger.schemas import MEASURES
from tests.rows import CALM_WEATHER


def evaluate(spark, expression, **columns) -> list:
    """Evaluate the expression over the given columns and return the results in row order."""
    return (
        spark.createDataFrame(pa.table(columns))
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_lenient_count_truncates_decimals_and_defaults_to_zero(spark):
    counts = {
        "12": 12,
        "12.7": 12,
        "-3.9": -3,
        " 45 ": 45,
        "+7": 7,
        "1e3": 1000,
        "15E-1": 1,
        ".9": 0,
        "5.": 5,
    }
    counts |= {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "9007199254740993.5": 9007199254740993,
    }
    nines = "9" * 24
    counts |= {
        f"12.{nines}": 12,
        f"0.{nines}": 0,
        f"-12{nines}e-24": -12,
        "0.00012e+5": 12,
        "0" * 30 + "7.5": 7,
    }
    invalid = [
        None,
        "",
        ".",
        "n/a",
        "inf",
        "NaN",
        "1,204",
        "12d",
        "1_000",
        "0x10",
        "7\n",
        "\t7",
        "٣",
        "1e",
        "- 1",
    ]
    counts |= dict.fromkeys(
        [*invalid, str(2**63), "1e19", "1e400", "1e-999999999", "1e999999999999"], 0
    )
    assert evaluate(spark, lenient_count("text"), text=list(counts)) == list(
        counts.values()
    )


def test_parse_count_accepts_one_to_nine_ascii_digits(spark):
    counts = {"0": 0, "007": 7, "999999999": 999999999}
    counts |= dict.fromkeys(["1000000000", "-3", " 5", "5\n", "٣", "", None])
    assert evaluate(spark, parse_count("text"), text=list(counts)) == list(
        counts.values()
    )


def test_from_epoch_millis_floors_to_seconds_and_returns_null_out_of_range(spark):
    timestamps = {
        -1: datetime(1969, 12, 31, 23, 59, 59),
        999: datetime(1970, 1, 1),
        -62_135_596_800_000: datetime.min,
        253_402_300_799_999: datetime.max.replace(microsecond=0),
    } | dict.fromkeys([-62_135_596_800_001, 253_402_300_800_000, 2**63 - 1, None])
    assert evaluate(
        spark, from_epoch_millis("millis"), millis=list(timestamps)
    ) == list(timestamps.values())


def test_parse_timestamp_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "NaT",
        "2025-02-30 10:00:00",
        "2025-03-28 24:00:00",
        "0000-01-01 00:00:00",
        "2025-3-8 01:00:00",
    ]
    invalid += [
        "2025-03-08",
        "2025-03-08T01:00:00",
        "2025-03-08 01:00:00 ",
        "2025-03-08 01:00:00.5",
        None,
    ]
    parsed = evaluate(
        spark, parse_timestamp("text"), text=["2024-02-29 23:59:59", *invalid]
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59)] + [None] * len(invalid)


def test_timestamp_in_session_dst_gap_is_not_shifted(spark):
    timestamps = ["2025-03-09 02:30:00", "1969-12-31 23:59:59"]
    hours = evaluate(spark, to_epoch_hour("text::timestamp_ntz"), text=timestamps)
    assert evaluate(spark, from_epoch_hour("hour"), hour=hours) == [
        datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23),
    ]
    assert (
        evaluate(spark, format_timestamp("text::timestamp_ntz"), text=timestamps)
        == timestamps
    )


def test_grid_index_rounds_ties_north_and_east(spark):
    degrees = [0.124, 0.125, -0.125, -0.126, math.nan, math.inf, None]
    assert evaluate(spark, to_grid_index("angle"), angle=degrees) == [
        0,
        1,
        0,
        -1,
        None,
        None,
        None,
    ]


def test_mercator_to_degrees_at_projection_bounds(spark):
    extent = math.pi * EARTH_RADIUS_M
    point = mercator_to_degrees("x", "y")
    assert evaluate(
        spark, point["longitude"], x=[extent, extent], y=[extent, math.inf]
    ) == [pytest.approx(180), None]
    assert evaluate(spark, point["latitude"], x=[extent, None], y=[extent, extent]) == [
        pytest.approx(85.05112878),
        None,
    ]


def test_rules_trigger_strictly_outside_thresholds_and_ignore_missing_values(spark):
    cases = [
        (
            CALM_WEATHER
            | {
                "windspeed_kph": 35.0,
                "precip_mm": 0.5,
                "temperature_c": 0.0,
                "pressure_hpa": 1010.0,
            },
            "",
        ),
        (CALM_WEATHER | {"windspeed_kph": 35.1, "precip_mm": 0.51}, "wind,precip"),
        (
            CALM_WEATHER | {"temperature_c": -0.1, "humidity_pct": 70.5},
            "temperature,humidity",
        ),
        (
            CALM_WEATHER
            | {"temperature_c": 30.1, "humidity_pct": 29.0, "pressure_hpa": 999.0},
            "temperature,humidity,pressure",
        ),
        (CALM_WEATHER | {"windspeed_kph": -math.inf, "apparent_temp_c": 99.0}, ""),
        (dict.fromkeys(MEASURES, math.nan), ""),
        (dict.fromkeys(MEASURES), ""),
    ]
    columns = {name: [measures[name] for measures, _ in cases] for name in MEASURES}
    masks = evaluate(spark, triggered_rules_mask(), **columns)
    assert evaluate(spark, format_rule_names("bits"), bits=masks) == [
        rule_names for _, rule_names in cases
    ]
    assert evaluate(spark, at_risk(), **columns) == [
        bool(rule_names) for _, rule_names in cases
    ]


def test_correlation_is_null_for_constant_column(spark):
    assert evaluate(spark, safe_corr("x", "y"), x=[0.1] * 7, y=list(range(7))) == [None]
    assert evaluate(spark, safe_corr("x", "y"), x=[1.0, 2.0, None], y=[3, 3, 9]) == [
        None
    ]
    assert evaluate(spark, safe_corr("x", "y"), x=[1.0, 2.0, None], y=[4, 3, 9]) == [
        pytest.approx(-1)
    ]
