"""Tests for the CLI, invoked as a scheduler would call it."""

import json

import pytest

from stormledger.catalog import JOBS, QUERIES, STREAMS
from stormledger.cli import main
from stormledger.jobs.quality import TEST_RESULTS
from tests.comparing import assert_rows
from tests.rows import at, write_input_tables, feed_feature, outage, weather

pytestmark = pytest.mark.usefixtures("spark")


def test_failed_quality_check_writes_results_and_exits_nonzero(warehouse, inputs):
    command = ["job", "test-models", "--inputs", inputs, "--warehouse", warehouse.root]
    write_input_tables(
        inputs,
        outage_data=[outage(), outage(incident_id=None, outage_type="Planned")],
        weather_data=[weather("")],
    )
    assert main(command) == 0
    write_input_tables(inputs, weather_data=[weather(None)])
    assert main(command) == 1
    assert_rows(
        warehouse.table(TEST_RESULTS).read().select("failures"), [(0,), (1,), (0,)]
    )


@pytest.mark.parametrize("kind", ["job", "stream"])
def test_landed_json_files_are_ingested_and_queryable(spark, warehouse, tmp_path, kind):
    landing_dir = tmp_path / "bodies"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    (landing_dir / "poll.json").write_text(
        json.dumps({"features": [feed_feature(OutageType="Not Planned")]}, indent=2)
    )
    assert (
        main(
            [
                kind,
                "ingest",
                "--bodies",
                str(landing_dir),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    input_arg = f"outage_data={warehouse.path('outage_data')}"
    assert (
        main(["query", "staging_outages", "--input", input_arg, "--output", output_dir])
        == 0
    )
    assert_rows(
        spark.read.parquet(output_dir).select("start_time", "customers_affected"),
        [(at(), "10")],
    )
    assert spark.table("stg_outage_data").count() == 1


def test_missing_input_directory_raises_instead_of_reading_as_empty(
    warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError):
        main(
            [
                "job",
                "build-models",
                "--inputs",
                str(tmp_path / "mistyped"),
                "--warehouse",
                warehouse.root,
            ]
        )


@pytest.mark.parametrize(
    ("kind", "names"), [("job", JOBS), ("stream", STREAMS), ("query", QUERIES)]
)
def test_help_lists_all_catalog_entries(capsys, kind, names):
    with pytest.raises(SystemExit):
        main([kind, "--help"])
    assert set(names) <= set(capsys.readouterr().out.split())
