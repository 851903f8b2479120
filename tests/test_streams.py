"""Streaming jobs produce the same tables regardless of batch boundaries, restarts, failures and replays."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stormledger.functions.risk import RISK_RULES
from stormledger.jobs.archives import OUTLOOKS, READINGS, VERSIONS
from stormledger.jobs.ingest import read_stored_outages
from stormledger.sources.scratch import create_scratch_folder
from stormledger.streaming import (
    alerts,
    archives,
    forecast,
    ingest,
    join,
    spells,
    windows,
)
from stormledger.streaming.runner import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_rows, assert_same_rows, run_sql_definition
from tests.rows import START, at, feature, write_input_tables, outage, reading, weather

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

ARRIVAL_TIME_COLUMNS = {
    "outage_responses": "landed_at",
    "outage_features": "landed_at",
    "outage_data": "start_time",
    "weather_data": "enriched_at",
    "weather_hourly": "fetched_at",
    "weather_outlooks": "issued_at",
}


def split_into_thirds(table_name: str, newest_first: bool) -> list[list[dict]]:
    rows = sorted(
        generate_edge_case_tables()[table_name],
        key=lambda row: row[ARRIVAL_TIME_COLUMNS[table_name]] or START,
        reverse=newest_first,
    )
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def run_with_injected_failure(
    start_query, warehouse, sources, failing_table, fail_once, newest_first=False
) -> None:
    """Process the first third of the rows and stop, inject a failure in the second third, then restart and finish."""
    trigger = (
        TriggerConfig(files_per_batch=1, disorder_hours=365 * 24)
        if newest_first
        else ONE_FILE_PER_BATCH
    )
    chunks = {name: split_into_thirds(name, newest_first) for name in sources}
    write_input_tables(warehouse.inputs, **{name: chunks[name][0] for name in sources})
    start_query(warehouse, trigger).awaitTermination()
    for i in (1, 2):
        write_input_tables(
            warehouse.inputs, **{name: chunks[name][i] for name in sources}
        )
    fail_once(failing_table)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        start_query(warehouse, trigger).awaitTermination()
    start_query(warehouse, trigger).awaitTermination()


def test_ingest_with_responses_arriving_newest_first(
    warehouse, inputs, awkward, fail_once
):
    write_input_tables(inputs, outage_data=generate_edge_case_tables()["outage_data"])
    sources = ["outage_responses"]
    run_with_injected_failure(
        ingest.start_ingest,
        warehouse,
        sources,
        "outage_data",
        fail_once,
        newest_first=True,
    )
    assert_same_rows(
        read_stored_outages(warehouse),
        run_sql_definition("outage_ingest_stream", awkward),
    )


@pytest.mark.parametrize(
    ("start", "sources", "table", "result"),
    [
        (
            ingest.start_latest_outages,
            ["outage_features"],
            ingest.LATEST_OUTAGES,
            "stream_latest_outages",
        ),
        (
            windows.start_county_windows,
            ["outage_features"],
            windows.COUNTY_WINDOWS,
            "stream_county_windows",
        ),
        (
            spells.start_outage_spells,
            ["outage_features"],
            spells.OUTAGE_SESSIONS,
            "stream_outage_sessions",
        ),
        (
            archives.start_weather_load,
            ["weather_hourly"],
            READINGS,
            "weather_hourly_load",
        ),
        (
            archives.start_outlook_load,
            ["weather_outlooks"],
            OUTLOOKS,
            "weather_outlook_load",
        ),
        (
            archives.start_version_history,
            ["outage_features"],
            VERSIONS,
            "outage_version_history",
        ),
    ],
)
def test_failure_on_last_write_of_batch_causes_no_data_loss_or_duplicates(
    warehouse, awkward, fail_once, start, sources, table, result
):
    last_written_table = (
        spells.COUNTED_SNAPSHOTS if table == spells.OUTAGE_SESSIONS else table
    )
    run_with_injected_failure(start, warehouse, sources, last_written_table, fail_once)
    expected_df = run_sql_definition(result, awkward)
    assert_same_rows(
        warehouse.table(table).read().select(*expected_df.schema.names), expected_df
    )


@pytest.mark.parametrize("newest_first", [False, True])
def test_outage_weather_join_is_independent_of_arrival_order(
    warehouse, awkward, fail_once, newest_first
):
    sources = ["outage_data", "weather_data"]
    run_with_injected_failure(
        join.start_weather_join,
        warehouse,
        sources,
        join.ARRIVALS,
        fail_once,
        newest_first,
    )
    assert_same_rows(
        join.joined_so_far(warehouse),
        run_sql_definition("stream_outage_weather_join", awkward),
    )


def test_streaming_forecast_matches_daily_batch_forecast(
    warehouse, inputs, awkward, fail_once
):
    write_input_tables(inputs, outage_data=generate_edge_case_tables()["outage_data"])
    run_with_injected_failure(
        forecast.start_county_forecast,
        warehouse,
        ["weather_data"],
        forecast.LIVE_FORECASTS,
        fail_once,
    )
    assert_same_rows(
        warehouse.table(forecast.LIVE_FORECASTS).read(),
        run_sql_definition("county_forecast_job", awkward),
    )


def test_late_features_are_written_to_side_output_once(warehouse, inputs):
    late_feature = feature(2, landed_at=at(6, seconds=1))
    write_input_tables(
        inputs,
        outage_features=[feature(1, landed_at=at(6)), late_feature, late_feature],
    )
    windows.start_county_windows(warehouse).awaitTermination()
    assert_rows(
        warehouse.table(windows.LATE_FEATURES).read().select("feature_id"), [(2,)]
    )
    assert_rows(
        warehouse.table(windows.COUNTY_WINDOWS).read().select("features"), [(1,)] * 4
    )


def brute_force_alerts(readings: list[dict]) -> list[tuple]:
    deduplicated_readings = {}
    for row in sorted(readings, key=lambda row: row["reading_id"]):
        if row["fetched_at"] - row["observed_at"] <= timedelta(hours=1):
            deduplicated_readings.setdefault(
                (row["latitude"], row["longitude"], row["observed_at"]), row
            )
    expected_alerts, suppressed_until = [], {}
    for (*point, hour), row in sorted(deduplicated_readings.items()):
        rule_values = [
            (rule, row[rule.measure])
            for rule in RISK_RULES
            if row[rule.measure] is not None
        ]
        triggered_rules = [
            rule.name
            for rule, value in rule_values
            if value < rule.low or value > rule.high
        ]
        if triggered_rules and hour >= suppressed_until.get(tuple(point), hour):
            expected_alerts.append(
                (*point, hour, row["reading_id"], ",".join(triggered_rules))
            )
            suppressed_until[tuple(point)] = hour + timedelta(hours=24)
    return expected_alerts


def test_alerts_match_brute_force(warehouse, fail_once):
    run_with_injected_failure(
        alerts.start_risk_alerts,
        warehouse,
        ["weather_hourly"],
        alerts.ALERT_OUTBOX,
        fail_once,
    )
    alerts.close_open_hours(warehouse)
    assert_rows(
        warehouse.table(alerts.ALERT_OUTBOX).read(),
        brute_force_alerts(generate_edge_case_tables()["weather_hourly"]),
    )


def test_lower_reading_id_cancels_pending_alert_for_open_hour(warehouse, inputs):
    write_input_tables(
        inputs, weather_hourly=[reading(5, 0, windspeed_kph=60.0, fetched_at=at(1))]
    )
    write_input_tables(
        inputs,
        weather_hourly=[
            reading(4, 0, fetched_at=at(1)),
            reading(6, 1, precip_mm=2.0),
            reading(7, 3),
        ],
    )
    alerts.start_risk_alerts(warehouse, ONE_FILE_PER_BATCH).awaitTermination()
    assert_rows(
        warehouse.table(alerts.ALERT_OUTBOX).read(),
        [(35.0, -120.0, at(1), 6, "precip")],
    )


def test_redelivery_does_not_reopen_closed_hour(warehouse, inputs):
    high_wind_reading = reading(5, 0, windspeed_kph=60.0)
    write_input_tables(
        inputs, weather_hourly=[reading(4, 0), high_wind_reading, reading(6, 3)]
    )
    write_input_tables(inputs, weather_hourly=[high_wind_reading])
    alerts.start_risk_alerts(warehouse, ONE_FILE_PER_BATCH).awaitTermination()
    alerts.close_open_hours(warehouse)
    assert warehouse.table(alerts.ALERT_OUTBOX).read().count() == 0


@pytest.mark.parametrize(
    ("start", "state", "batches", "most_rows", "result"),
    [
        (
            spells.start_outage_spells,
            spells.COUNTED_SNAPSHOTS,
            20,
            1,
            "stream_outage_sessions",
        ),
        (windows.start_county_windows, windows.LISTINGS, 5, 2, "stream_county_windows"),
        (join.start_weather_join, join.ARRIVALS, 6, 7, "stream_outage_weather_join"),
    ],
)
def test_state_and_scratch_space_stay_bounded(
    spark, warehouse, inputs, start, state, batches, most_rows, result
):
    for day in range(batches):
        write_input_tables(
            inputs,
            outage_features=[feature(day, 96 * day), feature(0)],
            outage_data=[outage(day, start_time=at(24 * day))],
            weather_data=[weather(enriched_at=at(24 * day + 20))],
        )
    scratch_root = Path(create_scratch_folder(spark, "test")).parent
    initial_folders = set(scratch_root.iterdir())
    start(warehouse, ONE_FILE_PER_BATCH).awaitTermination()

    assert warehouse.table(state).read().count() <= most_rows
    assert set(scratch_root.iterdir()) == initial_folders
    result_readers = {
        spells.COUNTED_SNAPSHOTS: spells.stored_spells,
        windows.LISTINGS: lambda wh: wh.table(windows.COUNTY_WINDOWS).read(),
        join.ARRIVALS: join.joined_so_far,
    }
    assert_same_rows(
        result_readers[state](warehouse), run_sql_definition(result, inputs)
    )


def test_batch_appends_new_rows_and_quarantines_overdue_rows(warehouse, inputs):
    write_input_tables(inputs, outage_features=[feature(1, 960)])
    windows.start_county_windows(warehouse).awaitTermination()
    initial_files = set(warehouse.table(windows.LISTINGS).read().inputFiles())
    write_input_tables(
        inputs, outage_features=[feature(1, 960), feature(2, 961), feature(3, 0)]
    )
    windows.start_county_windows(warehouse).awaitTermination()
    listings_df = warehouse.table(windows.LISTINGS).read()
    assert initial_files < set(listings_df.inputFiles())
    assert_rows(listings_df.select("feature_id"), [(1,), (2,)])
    assert_rows(
        warehouse.table(f"{windows.LISTINGS}_overdue").read().select("feature_id"),
        [(3,)],
    )
