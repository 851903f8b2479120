"""Tests for warehouse models, data quality checks and merges."""

import math

from tests.comparing import assert_rows
from tests.rows import at, batch_row, outage, reading, weather

SOURCES = {
    "outage_data": [
        outage(1),
        outage(2, county="SOUTH", outage_type="planned"),
        outage(3, incident_id="B", outage_type="Planned"),
        outage(4, incident_id="C"),
        outage(5, incident_id=None),
        outage(6, outage_type=None),
    ],
    "weather_data": [
        weather(windspeed_kph=math.nan, enriched_at=at(2)),
        weather(windspeed_kph=40.0),
        weather("B"),
        weather("a"),
        weather(None, objectid=4),
    ],
}


def test_staging_views(run):
    staged_df = run("staging_outages", **SOURCES).select("incident_id", "county")
    assert_rows(
        staged_df, [("A", "NORTH"), ("A", "SOUTH"), ("C", "NORTH"), (None, "NORTH")]
    )
    staged_df = run("staging_weather", **SOURCES).select("incident_id", "windspeed_kph")
    assert_rows(
        staged_df, [("A", None), ("A", 40.0), ("B", 10.0), ("a", 10.0), (None, 10.0)]
    )


def test_warehouse_model_build_and_forecast_input(run):
    expected = [
        ("NORTH", None),
        ("NORTH", 40.0),
        ("SOUTH", None),
        ("SOUTH", 40.0),
        ("NORTH", None),
        ("NORTH", None),
    ]
    for name in ("warehouse_model_build", "forecast_input"):
        assert_rows(run(name, **SOURCES).select("county", "windspeed_kph"), expected)


def test_warehouse_test_gate(run):
    row_counts = {
        "stg_outage_data": 4,
        "stg_weather_data": 5,
        "int_outage_weather_joined": 6,
    }
    expected = [
        (model, row_count, 1, True, True, False)
        for model, row_count in row_counts.items()
    ]
    assert_rows(run("warehouse_test_gate", **SOURCES), expected)


def test_incident_unique_check(run):
    assert_rows(run("incident_unique_check", **SOURCES), [("A", 2)])


def test_missing_incident_ids(run):
    missing_df = run("missing_incident_ids", **SOURCES)
    assert_rows(
        missing_df.select("objectid", "suggested_incident_id"), [(5, None), (4, "C")]
    )


def test_join_fanout_audit(run):
    assert_rows(
        run("join_fanout_audit", **SOURCES),
        [
            ("A", 2, 2, 4, "fan_out"),
            ("B", 0, 1, 0, "filtered_outage"),
            ("C", 1, 0, 1, "no_weather"),
            ("a", 0, 1, 0, "orphan_weather"),
        ],
    )


def test_incident_weather_table(run):
    incidents_df = run("incident_weather_table", **SOURCES)
    assert_rows(
        incidents_df.select(
            "incident_id", "outage_rows", "county", "enriched_at", "windspeed_kph"
        ),
        [("A", 2, "SOUTH", at(2), None), ("C", 1, "NORTH", None, None)],
    )


def test_risk_factor_impact(run):
    unset_flags = (False,) * 4
    assert_rows(
        run("risk_factor_impact", **SOURCES),
        [(True, *unset_flags, 2, 1, 0, 2 / 6), (False, *unset_flags, 4, 2, 2, 4 / 6)],
    )


def test_source_column_profile(run):
    profile_df = run("source_column_profile", **SOURCES).filter(
        "column_name IN ('incident_id', 'windspeed_kph')"
    )
    assert_rows(
        profile_df,
        [
            ("outage_data", "incident_id", 6, 1, 0, 3, 3),
            ("weather_data", "incident_id", 5, 1, 0, 3, 2),
            ("weather_data", "windspeed_kph", 5, 1, 0, 2, 3),
        ],
    )


def test_joined_incremental_refresh(run):
    batch = [
        batch_row(1, incident_id="B"),
        batch_row(3, incident_id="B"),
        batch_row(4, incident_id="C", cause="Ice"),
    ]
    changes_df = run("joined_incremental_refresh", **SOURCES, outage_batch=batch)
    assert_rows(
        changes_df.select("incident_id", "windspeed_kph", "delta"),
        [("A", None, -1), ("A", 40.0, -1), ("B", 10.0, 2)],
    )


def test_merge_change_log(run):
    outages = [outage(1), outage(2), outage(2, cause=None), outage(3)]
    batch = [
        batch_row(1),
        batch_row(2, end_time="NaT"),
        batch_row(3),
        batch_row(3),
        batch_row(None),
    ]
    assert_rows(
        run("merge_change_log", outage_data=outages, outage_batch=batch),
        [
            (1, "unchanged", 1, ""),
            (2, "update", 2, "cause,end_time"),
            (None, "insert", 0, ""),
        ]
        + [(3, "ambiguous", 1, "")] * 2,
    )


def test_outage_row_validation(run):
    outages = [
        outage(1),
        outage(2, end_time=at(-1)),
        outage(2),
        outage(None, customers_affected="-1"),
    ]
    outages += [
        outage(3, latitude=0.0, longitude=0.0),
        outage(4, latitude=0.0, incident_id=""),
    ]
    assert_rows(
        run("outage_row_validation", outage_data=outages).drop("incident_id"),
        [
            (2, "ends_before_start"),
            (None, "null_objectid"),
            (None, "bad_customers"),
            (3, "bad_location"),
        ]
        + [(2, "repeated_objectid")] * 2,
    )


def test_weather_enrichment_job(run):
    outages = [
        outage(1),
        outage(2, latitude=34.875, start_time=at(0, 59)),
        outage(3, latitude=35.125),
    ]
    readings = [
        reading(1, windspeed_kph=50.0),
        reading(2, windspeed_kph=None, temperature_c=3.0),
    ]
    added_df = run(
        "weather_enrichment_job",
        outage_data=outages * 2,
        weather_data=[weather()],
        weather_hourly=readings,
    )
    assert_rows(
        added_df.select("objectid", "latitude", "temperature_c", "windspeed_kph"),
        [(2, 34.875, 3.0, None)],
    )


def test_stream_outage_weather_join(run):
    enrichment_times = (at(seconds=-1), at(), at(48), at(48, seconds=1), None)
    outages = [
        outage(1),
        outage(2, incident_id=None),
        outage(3, start_time=at(49)),
        outage(4, start_time=None),
    ]
    joined_df = run(
        "stream_outage_weather_join",
        outage_data=outages,
        weather_data=[weather(enriched_at=t) for t in enrichment_times],
    )
    assert_rows(
        joined_df.select("objectid", "enriched_at"),
        [(1, at()), (1, at(48)), (2, None), (3, None)],
    )
