"""Tests for jobs run in sequence against a shared warehouse, including missing-source handling."""

import json
import os
from pathlib import Path

import pytest

from stormledger.cli import main
from stormledger.jobs import audit, forecast, ingest, publishing, quality, warnings
from stormledger.jobs.enrich import enrich_outages
from stormledger.jobs.models import build_gated, rebuild_models, refresh_joined
from stormledger.operators.checks import DataQualityError
from stormledger.sources.feed import read_landed_bodies
from stormledger.sources.warehouse import Warehouse
from tests.comparing import assert_rows, assert_same_rows, run_sql_definition
from tests.rows import (
    at,
    batch_row,
    feature,
    write_input_tables,
    feed_feature,
    outage,
    reading,
    response,
    weather,
    zone,
)


def read_customers_affected(warehouse: Warehouse):
    return ingest.read_stored_outages(warehouse).select("customers_affected")


@pytest.mark.parametrize(
    "given", [{}, {"outage_data": [outage()]}, {"weather_data": [weather()]}]
)
@pytest.mark.parametrize(
    "job",
    [
        quality.gate_models,
        build_gated,
        forecast.publish_county_forecast,
        publishing.publish_catalog,
    ],
)
def test_missing_source_raises_and_preserves_existing_tables(
    spark, warehouse, inputs, given, job
):
    write_input_tables(inputs, **given)
    warehouse.publish(forecast.COUNTY_FORECASTS, spark.range(1))
    with pytest.raises(FileNotFoundError):
        job(warehouse)
    assert (
        warehouse.table(forecast.COUNTY_FORECASTS).version,
        warehouse.joined().version,
    ) == (1, 0)


def test_null_id_in_built_table_fails_quality_gate_after_source_is_fixed(
    spark, warehouse, inputs, tmp_path
):
    write_input_tables(
        inputs, outage_data=[outage(incident_id=None)], weather_data=[weather()]
    )
    rebuild_models(warehouse)
    fixed_inputs = write_input_tables(
        tmp_path / "mended", outage_data=[outage()], weather_data=[weather()]
    )
    with pytest.raises(DataQualityError, match=r"^not_null\(int_outage_weather_joined"):
        quality.gate_models(Warehouse(spark, warehouse.root, fixed_inputs))


def test_backfill_overwrites_late_arriving_poll_and_survives_ingest_rerun(
    warehouse, inputs
):
    late_response = response(1, [feed_feature(1, ImpactedCustomers=1)], landed_at=at(5))
    write_input_tables(
        inputs,
        outage_responses=[late_response],
        outage_features=[feature(1, 8, impactedcustomers="2")],
    )
    for load, expected in (
        (ingest.load_responses, "1"),
        (ingest.backfill_features, "2"),
        (ingest.load_responses, "2"),
    ):
        load(warehouse)
        assert_rows(read_customers_affected(warehouse), [(expected,)])


def test_same_rows_are_merged_again_with_new_batch_id(warehouse, inputs):
    write_input_tables(
        inputs,
        outage_batch=[batch_row(1)],
        outage_responses=[response(1, [feed_feature(1, ImpactedCustomers=99)])],
    )
    ingest.merge_batch(warehouse, batch_id="monday")
    ingest.load_responses(warehouse)
    assert (
        main(
            [
                "job",
                "merge-batch",
                "--batch-id",
                "tuesday",
                "--inputs",
                inputs,
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert_rows(read_customers_affected(warehouse), [("10",)])


def test_empty_batch_does_not_create_table_version(warehouse, inputs):
    write_input_tables(
        inputs,
        outage_responses=[response(1, [feed_feature(1)])],
        outage_batch=[],
        outage_features=[],
    )
    ingest.load_responses(warehouse)
    write_input_tables(
        inputs, outage_responses=[response(2, []), response(3, None, http_status=None)]
    )
    assert ingest.load_responses(warehouse) == ingest.LoadReport(0, 1)
    ingest.merge_batch(warehouse, batch_id="a")
    ingest.backfill_features(warehouse)
    assert warehouse.outages().version == warehouse.table(ingest.STAGE).version == 1


@pytest.mark.parametrize("millis_apart", [100, 0])
def test_files_landed_in_same_second_are_ordered_by_mtime_then_path(
    spark, warehouse, tmp_path, millis_apart
):
    landing_dir = tmp_path / "bodies"
    landing_dir.mkdir()
    for i in range(9):
        file = landing_dir / f"poll-{8 - i if millis_apart else i}"
        file.write_text(
            json.dumps({"features": [feed_feature(1, ImpactedCustomers=i)]})
        )
        os.utime(file, ns=(10**18 + i * millis_apart * 10**6,) * 2)
    ingest.load_responses(warehouse, read_landed_bodies(spark.read, str(landing_dir)))
    assert_rows(read_customers_affected(warehouse), [("8",)])


def test_single_row_merge_rewrites_only_one_file(spark, tmp_path, samples):
    warehouse = Warehouse(spark, str(tmp_path), str(samples / "sf0.1"))
    batch = spark.sql("SELECT 2000 AS objectid")
    ingest.merge_batch(warehouse, batch, batch_id="a")
    files_before = set(warehouse.outages().read().inputFiles())
    ingest.merge_batch(warehouse, batch, batch_id="b")
    assert (
        len(files_before - set(warehouse.outages().read().inputFiles()))
        == 1
        < len(files_before) / 4
    )


def test_incremental_refresh_matches_rebuild_after_other_jobs_run(warehouse, inputs):
    existing = [outage(1), outage(2, incident_id="B", start_time=at(48))]
    write_input_tables(
        inputs,
        outage_data=existing,
        weather_data=[],
        weather_hourly=[reading(1, windspeed_kph=50.0)],
    )
    write_input_tables(
        inputs,
        outage_responses=[
            response(1, [feed_feature(3, IncidentId="A", OutageType="Not Planned")])
        ],
    )
    write_input_tables(
        inputs, outage_batch=[batch_row(4), batch_row(1, incident_id="C")]
    )
    batch = warehouse.input("outage_batch")
    for job in (rebuild_models, enrich_outages, ingest.load_responses):
        job(warehouse)
    refresh_joined(warehouse, batch.filter("objectid = 4"), batch_id="a")
    before = warehouse.joined().read()
    assert_rows(
        before.select("incident_id", "windspeed_kph"), [("A", 50.0)] * 3 + [("B", None)]
    )

    refresh_joined(warehouse, batch.filter("objectid = 1"), batch_id="b")
    after = warehouse.joined().read()
    assert_rows(
        after.select("incident_id", "windspeed_kph"),
        [("A", 50.0)] * 2 + [("B", None), ("C", None)],
    )
    assert len(set(before.inputFiles()) & set(after.inputFiles())) == 1


def test_audit_fails_when_joined_table_is_missing_or_stale(warehouse, inputs):
    write_input_tables(
        inputs,
        outage_data=[outage(1), outage(1)],
        weather_data=[weather()],
        outage_batch=[batch_row(1, county=None)],
    )
    with pytest.raises(FileNotFoundError):
        audit.gate_joined(warehouse)
    rebuild_models(warehouse)
    audit.gate_joined(warehouse)
    ingest.merge_batch(warehouse, batch_id="a")
    with pytest.raises(DataQualityError):
        audit.gate_joined(warehouse)
    results = warehouse.table(audit.AUDIT_RESULTS).read()
    assert_rows(
        results, [("NORTH", 2, 0, 0, 0, 2, False), (None, 0, 2, 0, 2, 0, False)]
    )
    assert warehouse.joined().version == 1


def test_published_catalog_is_visible_across_sessions_and_restorable_from_script(
    spark, warehouse, awkward
):
    script_path = publishing.publish_catalog(
        Warehouse(spark, warehouse.root, awkward), "kept_"
    )
    relations = {
        "stg_outage_data": "staging_outages",
        "stg_weather_data": "staging_weather",
        "int_outage_weather_joined": "warehouse_model_build",
        "county_weather_forecasts": "county_forecast_job",
    }
    drop_statements = [
        f"DROP DATABASE kept_{layer} CASCADE" for layer in publishing.LAYERS
    ]
    for statements in (
        [],
        drop_statements + Path(script_path).read_text().splitlines(),
    ):
        new_session = spark.newSession()
        for statement in statements:
            new_session.sql(statement)
        for name, definition in relations.items():
            assert_same_rows(
                new_session.table(f"kept_analytics.{name}"),
                run_sql_definition(definition, awkward),
            )


def test_republishing_points_catalog_at_new_data(spark, inputs):
    write_input_tables(inputs, outage_data=[], weather_data=[])
    empty_summary = publishing.warehouse_publish_job(spark, inputs)
    assert_rows(
        empty_summary.groupBy("kind", "row_count", "null_rows").count(),
        [("VIEW", 0, 0, 18), ("BASE TABLE", 0, 0, 48)],
    )
    write_input_tables(
        inputs,
        outage_data=[outage()],
        weather_data=[weather(precip_mm=float("nan")), weather()],
    )
    assert_rows(
        publishing.warehouse_publish_job(spark, inputs)
        .filter("column_name = 'precip_mm'")
        .drop("column_name"),
        [
            ("raw", "weather_data", "BASE TABLE", 8, "double", 2, 0),
            ("analytics", "stg_weather_data", "VIEW", 6, "double", 2, 1),
            (
                "analytics",
                "int_outage_weather_joined",
                "BASE TABLE",
                11,
                "double",
                2,
                1,
            ),
            ("analytics", "county_weather_forecasts", "BASE TABLE", 5, "double", 24, 0),
        ],
    )


def test_warnings_use_latest_outlook_and_rerun_overwrites_only_requested_date(
    warehouse, inputs
):
    def make_outlook(
        outlook_id: int, issued_hour: int, wind_by_hour: dict[int, float]
    ) -> dict:
        hourly = {
            "local_time": [f"{at(hour):%Y-%m-%dT%H:%M}" for hour in wind_by_hour],
            "windspeed_kph": list(wind_by_hour.values()),
        }
        location = {"latitude": 35.0, "longitude": -120.0, "utc_offset_seconds": 0}
        return {
            "outlook_id": outlook_id,
            "issued_at": at(issued_hour),
            "hourly": hourly,
            **location,
        }

    high_winds = dict.fromkeys((12, 13, 20, 36, 37), 60.0)
    write_input_tables(
        inputs,
        weather_outlooks=[
            make_outlook(1, 6, high_winds),
            make_outlook(2, 12, {20: 5.0}),
            make_outlook(3, 30, {36: 5.0}),
        ],
        postal_zones=[zone(1, (-120.1, 34.9), (-119.9, 34.9), (-120.0, 35.1))],
        outage_data=[
            outage(1),
            outage(2, start_time=at(12)),
            outage(3, outage_type="Planned"),
        ],
    )
    first = (at(12), "NORTH", at(13), 2, 1, 1000, 1, True)
    second = (at(36), "NORTH", at(37), 1, 1, 1000, 2, False)
    assert_rows(warnings.publish_warnings(warehouse), [first, second])
    write_input_tables(inputs, outage_data=[outage(4)])
    assert_rows(
        warnings.publish_warnings(warehouse, [at(36).date()]),
        [first, (*second[:6], 3, False)],
    )
