"""Scalability tests for query plans on large, skewed tables."""

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from stormledger.functions import sql
from stormledger.functions.clock import from_epoch_seconds
from stormledger.jobs.audit import compare_joined
from stormledger.jobs.ingest import merge_batch
from stormledger.jobs.models import rebuild_models
from stormledger.operators.series import explode_range
from stormledger.plans.forecast.persistence import forecast_counties, join_first_weather
from stormledger.plans.forecast.series import build_hourly_series, read_first_weather
from stormledger.plans.places.repeats import find_repeated_incidents
from stormledger.plans.places.zones import outage_zone_assignment
from stormledger.plans.polls.identity import resolve_outage_identities
from stormledger.plans.risk.rules import count_rule_combinations
from stormledger.plans.warehouse.audits import audit_fan_out
from stormledger.plans.weather.lookups import lookup_weather_at_start
from stormledger.sources.inputs import read_input
from tests.comparing import assert_rows, get_executed_plan
from tests.rows import at, batch_row, write_input_tables, outage, reading, weather

NUM_ROWS = 200_000


def count_shuffled_rows(spark, action: Callable[[], object]) -> int:
    """Run the action and return the total shuffle records written by its Spark jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.fixture
def one_huge_incident(spark, inputs) -> tuple[DataFrame, DataFrame]:
    """Return outages and weather for one incident whose 40-billion-row join is too large to materialise in a test."""
    write_input_tables(
        inputs, outage_data=[outage()], weather_data=[weather(windspeed_kph=50.0)]
    )
    tables = (
        read_input(spark, inputs, name) for name in ("outage_data", "weather_data")
    )
    return tuple(
        explode_range(df, "copy", "1", str(NUM_ROWS)).drop("copy") for df in tables
    )


def test_forecasts_and_audits_avoid_join_fan_out(one_huge_incident):
    series = build_hourly_series(join_first_weather(*one_huge_incident))
    assert_rows(
        series.select("windspeed_kph", "outages", "joined_rows"),
        [(50.0, NUM_ROWS, NUM_ROWS**2)],
    )
    assert_rows(
        audit_fan_out(*one_huge_incident).select("joined_rows"), [(NUM_ROWS**2,)]
    )
    assert_rows(
        count_rule_combinations(*one_huge_incident).select("wind", "joined_rows"),
        [(True, NUM_ROWS**2)],
    )


def test_identity_resolution_avoids_pairwise_join_for_skewed_incident(spark):
    groups = resolve_outage_identities(
        spark.range(NUM_ROWS).selectExpr("id AS objectid", "'A' AS incident_id")
    )
    assert_rows(
        groups.groupBy("group_id", "group_objects", "group_incidents").count(),
        [(0, NUM_ROWS, 1, NUM_ROWS)],
    )


def test_repeated_incidents_at_one_site_are_counted_without_pairwise_join(spark):
    outages = spark.range(NUM_ROWS).select(
        from_epoch_seconds("id").alias("start_time"),
        *sql(
            "string(id) AS incident_id",
            "'Not Planned' AS outage_type",
            "35D AS latitude",
            "-120D AS longitude",
        ),
    )
    totals = find_repeated_incidents(outages).selectExpr(
        "count(*)", "sum(forerunners)", "max(seconds_since)"
    )
    assert_rows(totals, [(NUM_ROWS - 1, NUM_ROWS * (NUM_ROWS - 1) // 2, 1)])


def test_forecast_uses_predicate_pushdown_and_column_pruning(spark, awkward, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(forecast_counties(read_first_weather(spark, awkward)))
    assert "Not(EqualTo(outage_type,Planned))" in plan
    assert (
        "ReadSchema: struct<incident_id:string,start_time:timestamp_ntz,county:string,outage_type:string>"
        in plan
    )


def test_enrichment_pushes_down_date_filters_for_pending_outages(
    spark, inputs, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    write_input_tables(
        inputs,
        outage_data=[outage(1), outage(2, start_time=at(100))],
        weather_hourly=[reading(1), reading(2, 100)],
    )
    enriched = lookup_weather_at_start(
        *(read_input(spark, inputs, name) for name in ("outage_data", "weather_hourly"))
    )
    for start_day, end_day in (("08", "09"), ("12", "13")):
        date_filter = f"GreaterThanOrEqual(observed_at,2025-03-{start_day}T00:00),LessThan(observed_at,2025-03-{end_day}T00:00)"
        assert date_filter in get_executed_plan(enriched)
    assert_rows(enriched.select("objectid"), [(1,), (2,)])


def test_zone_assignment_does_not_broadcast_outage_points(spark, awkward):
    assert (
        "SortMergeJoin [knownfloatingpointnormalized(normalizenanandzero(cell_size"
        in get_executed_plan(outage_zone_assignment(spark, awkward))
    )


def test_audit_does_not_shuffle_expected_rows_for_non_skewed_incidents(
    spark, warehouse, inputs
):
    outages = [outage(i, incident_id=str(i % 4), start_time=at(i)) for i in range(200)]
    weather_rows = [weather(str(i % 4), precip_mm=float(i)) for i in range(200)]
    write_input_tables(inputs, outage_data=outages, weather_data=weather_rows)
    rebuild_models(warehouse)
    tables = [
        table.read()
        for table in (warehouse.joined(), warehouse.outages(), warehouse.weather())
    ]
    expected = [("NORTH", 10_000, 10_000, 0, 0, 0, True)]
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: assert_rows(compare_joined(*tables), expected)
        )
        < 12_000
    )


@pytest.mark.parametrize("crowded_rows", [0, 5, 1000])
def test_audit_results_are_independent_of_skew_threshold(
    warehouse, inputs, crowded_rows
):
    outages = [outage(1), outage(1), outage(2, incident_id="B", county="SOUTH")]
    null_key_outages = [outage(3, incident_id=None, county=None)] * 3
    write_input_tables(
        inputs,
        outage_data=outages + null_key_outages,
        weather_data=[weather(), weather(precip_mm=None), weather(None)],
    )
    rebuild_models(warehouse)
    write_input_tables(inputs, weather_data=[weather(), weather("B")])
    tables = [
        table.read()
        for table in (warehouse.joined(), warehouse.outages(), warehouse.weather())
    ]
    expected = [
        ("NORTH", 4, 6, 0, 2, 0, False),
        ("SOUTH", 1, 1, 0, 1, 1, False),
        (None, 3, 3, 3, 0, 0, False),
    ]
    assert_rows(compare_joined(*tables, crowded_rows), expected)


def test_weather_lookup_avoids_archive_shuffle_when_backlog_cannot_be_broadcast(
    spark, inputs, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    archive = [reading(i, i % 20, longitude=i // 20 / 4 - 120) for i in range(2000)]
    write_input_tables(
        inputs,
        outage_data=[outage(1), outage(2, start_time=at(3))],
        weather_hourly=archive,
    )
    enriched = lookup_weather_at_start(
        *(read_input(spark, inputs, name) for name in ("outage_data", "weather_hourly"))
    )
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: assert_rows(enriched.select("objectid"), [(1,), (2,)])
        )
        < 100
    )


def test_merge_shuffles_unchanged_outages_only_on_write(
    spark, warehouse, inputs, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write_input_tables(
        inputs,
        outage_data=list(map(outage, range(2000))),
        outage_batch=[batch_row(1, county="MOVED")],
    )
    assert (
        0
        < count_shuffled_rows(spark, lambda: merge_batch(warehouse, batch_id="a"))
        < 4500
    )
    assert_rows(
        warehouse.outages().read().groupBy("county").count(),
        [("MOVED", 1), ("NORTH", 1999)],
    )
