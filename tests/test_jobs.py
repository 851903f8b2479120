"""Tests for batch jobs covering incremental loads, idempotent reruns and failure recovery."""

import math

import pytest

from stormledger.definitions import load_sql_definition
from stormledger.jobs import archives, forecast, ingest, quality
from stormledger.jobs.daily import refresh_daily
from stormledger.jobs.enrich import enrich_outages
from stormledger.jobs.models import rebuild_models, refresh_joined
from stormledger.plans.warehouse.batches import stage_batch
from stormledger.plans.warehouse.models import JOINED_MODEL
from stormledger.schemas import OUTAGE_COLUMNS
from stormledger.sources.inputs import read_input
from stormledger.sources.table import Table
from stormledger.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.comparing import (
    assert_rows,
    assert_same_rows,
    run_sql_definition,
    get_executed_plan,
    count_rows_by_task,
    run_sql,
)
from tests.rows import (
    at,
    batch_row,
    write_input_tables,
    feed_feature,
    outage,
    reading,
    response,
    weather,
)


def test_ingest_creates_tables_quarantines_invalid_responses_and_is_idempotent(
    warehouse, inputs
):
    valid = response(
        1,
        [
            feed_feature(1, County=None),
            feed_feature(None),
            feed_feature(1, ImpactedCustomers="12.7"),
        ],
    )
    invalid = [
        response(2, [feed_feature(2)], http_status=503),
        response(3, "{"),
        response(4, [{"attributes": {}}]),
    ]
    write_input_tables(
        inputs, outage_responses=[valid, valid, *invalid, response(5, [])]
    )
    for expected_report in (ingest.LoadReport(3, 3), ingest.LoadReport(0, 0)):
        assert ingest.load_responses(warehouse) == expected_report
        outages = ingest.read_stored_outages(warehouse).select(
            "objectid", "customers_affected", "county", "cause"
        )
        assert_rows(
            outages, [(1, "12", "Unknown", None), (None, "10", "Unknown", None)]
        )
    quarantine = (
        warehouse.table(ingest.RESPONSE_QUARANTINE)
        .read()
        .select("response_id", "body", "reason")
    )
    reasons = ("http_error", "malformed", "missing_required")
    assert_rows(
        quarantine,
        [
            (row["response_id"], row["body"], reason)
            for row, reason in zip(invalid, reasons)
        ],
    )


def test_failed_stage_merge_preserves_table_and_retry_is_idempotent(
    warehouse, inputs, fail_once
):
    existing = [outage(1), outage(1, cause="Ice"), outage(2), outage(None)]
    batch = [
        batch_row(1, cause=None),
        batch_row(2, cause="X"),
        batch_row(2, cause="X"),
        batch_row(3),
        batch_row(None),
    ]
    write_input_tables(inputs, outage_data=existing, outage_batch=batch)
    fail_once("outage_data")
    with pytest.raises(OSError):
        ingest.merge_batch(warehouse, batch_id="a")
    assert_same_rows(
        ingest.read_stored_outages(warehouse), warehouse.input("outage_data")
    )

    assert [
        ingest.merge_batch(warehouse, batch_id="a").rows_loaded for _ in range(2)
    ] == [5, 0]
    expected = [
        (1, None),
        (1, None),
        (2, "Wind"),
        (3, "Wind"),
        (None, "Wind"),
        (None, "Wind"),
    ]
    assert_rows(
        ingest.read_stored_outages(warehouse).select("objectid", "cause"), expected
    )
    assert_rows(
        warehouse.table(ingest.AMBIGUOUS_QUARANTINE).read().select("objectid"),
        [(2,), (2,)],
    )


def test_stage_batch_resolves_columns_by_name(spark):
    staged = stage_batch(
        spark.sql(
            "SELECT 'NaT' AS END_TIME, 4 AS Customers_Affected, 9 AS OBJECTID, 1 AS crew"
        )
    )
    assert staged.dtypes == list(OUTAGE_COLUMNS.items())
    assert_rows(
        staged, [(9, None, None, None, None, None, "4", None, None, None, None, None)]
    )


def test_incremental_backfill_matches_full_backfill(spark, warehouse, inputs, awkward):
    write_input_tables(inputs, outage_data=generate_edge_case_tables()["outage_data"])
    features = read_input(spark, awkward, "outage_features")
    for batch_filter in ("feature_id >= 200", "feature_id < 300"):
        ingest.backfill_features(warehouse, features.filter(batch_filter))
    assert_same_rows(
        ingest.read_stored_outages(warehouse),
        run_sql_definition("outage_backfill_merge", awkward),
    )


def test_enrichment_is_idempotent(spark, tmp_path, awkward):
    warehouse = Warehouse(spark, str(tmp_path), awkward)
    first = enrich_outages(warehouse)
    second = enrich_outages(warehouse)
    assert_same_rows(
        first.new_rows.drop("weather_source", "enriched_at"),
        run_sql_definition("enriched_outages", awkward),
    )
    assert (
        first.new_rows.dropna(subset=["weather_source", "enriched_at"]).count()
        == first.enriched
        > 0
    )
    assert second.enriched == 0 < second.still_pending <= first.still_pending
    assert (
        warehouse.weather().read().count()
        == warehouse.input("weather_data").count() + first.enriched
    )


def test_daily_refresh_stops_at_failed_stage_and_resumes(warehouse, inputs, fail_once):
    geolocated = feed_feature(
        2, IncidentId="B", County="SOUTH", OutageType="Not Planned", x=1.0, y=1.0
    )
    write_input_tables(
        inputs,
        outage_responses=[
            response(1, [geolocated, feed_feature(None, OutageType="Not Planned")])
        ],
        weather_hourly=[reading(1, latitude=0.0, longitude=0.0, windspeed_kph=50.0)],
    )
    fail_once(JOINED_MODEL)
    with pytest.raises(OSError):
        refresh_daily(warehouse)
    assert not warehouse.table(forecast.COUNTY_FORECASTS).version

    report = refresh_daily(warehouse)
    assert "stg_outage_data" in report.failed_tests
    assert (warehouse.outages().read().count(), warehouse.weather().read().count()) == (
        2,
        1,
    )
    forecasts = (
        warehouse.table(forecast.COUNTY_FORECASTS)
        .read()
        .select("ds", "county", "forecast_outage")
    )
    flags = [("SOUTH", True), ("Unknown", False)]
    assert_rows(
        forecasts, [(str(at(hour)), *flag) for hour in range(1, 25) for flag in flags]
    )


@pytest.mark.parametrize("failing", ["outage_data", JOINED_MODEL])
def test_retried_incremental_refresh_matches_full_rebuild(
    spark, tmp_path, awkward, fail_once, failing
):
    warehouse = Warehouse(spark, str(tmp_path), awkward)
    rebuild_models(warehouse)
    fail_once(failing)
    with pytest.raises(OSError):
        refresh_joined(warehouse, batch_id="a")
    assert_same_rows(
        refresh_joined(warehouse, batch_id="a"),
        run_sql_definition("joined_incremental_refresh", awkward),
    )
    merge_sql = load_sql_definition("outage_stage_merge")
    join_sql = load_sql_definition("joined_rows")
    rebuild_sql = (
        f"WITH merged AS ({merge_sql}), outage_data AS (FROM merged) FROM ({join_sql})"
    )
    assert_same_rows(warehouse.joined().read(), run_sql(rebuild_sql, awkward))


def test_next_refresh_applies_pending_changes_from_failed_run(
    warehouse, inputs, fail_once
):
    write_input_tables(
        inputs,
        outage_data=[outage(1)],
        weather_data=[],
        outage_batch=[batch_row(1, county="MOVED"), batch_row(2)],
    )
    batch = warehouse.input("outage_batch")
    rebuild_models(warehouse)
    fail_once(JOINED_MODEL)
    with pytest.raises(OSError):
        refresh_joined(warehouse, batch.filter("objectid = 1"), batch_id="a")
    refresh_joined(warehouse, batch.filter("objectid = 2"), batch_id="b")
    assert_rows(warehouse.joined().read().select("county"), [("MOVED",), ("NORTH",)])


@pytest.mark.parametrize(
    ("load", "source", "serial", "result"),
    [
        (
            archives.load_hourly_weather,
            "weather_hourly",
            "reading_id",
            "weather_hourly_load",
        ),
        (
            archives.load_outlooks,
            "weather_outlooks",
            "outlook_id",
            "weather_outlook_load",
        ),
        (
            archives.update_version_history,
            "outage_features",
            "feature_id",
            "outage_version_history",
        ),
    ],
)
def test_overlapping_batches_match_full_load(
    spark, warehouse, awkward, load, source, serial, result
):
    source_df = read_input(spark, awkward, source)
    load(warehouse, source_df.filter(f"{serial} % 3 > 0"))
    assert_same_rows(
        load(warehouse, source_df.filter(f"{serial} % 3 < 2")),
        run_sql_definition(result, awkward),
    )


def test_weather_load_quarantines_invalid_values_and_preserves_other_partitions(
    warehouse, inputs
):
    write_input_tables(
        inputs,
        weather_hourly=[
            reading(1, humidity_pct=104.0, precip_mm=None),
            reading(2, 24, pressure_hpa=math.nan),
        ],
    )
    hourly = warehouse.input("weather_hourly")
    first_day_files = archives.load_hourly_weather(
        warehouse, hourly.filter("reading_id = 1")
    ).inputFiles()
    assert set(first_day_files) < set(
        archives.load_hourly_weather(
            warehouse, hourly.filter("reading_id = 2")
        ).inputFiles()
    )
    rejected = (
        warehouse.table(archives.REJECTED_VALUES)
        .read()
        .select("reading_id", "measure", "rejected_value")
    )
    assert_rows(rejected, [(1, "humidity_pct", 104.0), (2, "pressure_hpa", "nan")])


def test_weather_archive_aggregation_bounds_rows_per_task(
    warehouse, inputs, monkeypatch
):
    original_replace = Table.replace
    written_by_path = {}

    def replace_spy(table, df, *options):
        written_by_path[table.path] = df
        return original_replace(table, df, *options)

    monkeypatch.setattr(Table, "replace", replace_spy)
    monkeypatch.setattr(
        "stormledger.operators.series.ROWS_PER_TASK", 100, raising=False
    )
    revisions = [reading(i, i % 20, longitude=i // 40 / 4) for i in range(3000)]
    write_input_tables(inputs, weather_hourly=revisions + revisions[:100])
    archives.load_hourly_weather(warehouse)
    for table_name, expected_count in (
        (archives.READING_REVISIONS, 3000),
        (archives.READINGS, 1500),
    ):
        written_df = written_by_path[warehouse.path(table_name)]
        rows_per_task = count_rows_by_task(written_df)
        assert sum(rows_per_task) == expected_count
        assert max(rows_per_task) < 150
        _, pre_shuffle_plan = get_executed_plan(written_df).split("Exchange")
        assert "Aggregate" not in pre_shuffle_plan


def test_forecast_rerun_overwrites_only_requested_date(warehouse, inputs):
    write_input_tables(
        inputs,
        outage_data=[outage(1), outage(2, start_time=at(48))],
        weather_data=[weather()],
    )
    forecast.backfill_forecasts(warehouse)
    write_input_tables(inputs, weather_data=[weather(temperature_c=-5.0)])
    history = forecast.backfill_forecasts(warehouse, [at(48).date()]).select(
        "run_date", "temperature_c"
    )
    assert_rows(
        history, [(at(24).date(), 15.0), (at(48).date(), -5.0), (at(72).date(), 15.0)]
    )


def test_every_stored_outage_is_valid_or_quarantined(spark, tmp_path, awkward):
    warehouse = Warehouse(spark, str(tmp_path), awkward)
    invalid = quality.validate_outages(warehouse).drop("rules")
    assert_same_rows(
        warehouse.table(quality.VALID_OUTAGES).read().union(invalid),
        warehouse.input("outage_data"),
    )
