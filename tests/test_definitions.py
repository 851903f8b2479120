"""Tests that each query with a SQL definition returns the same rows as that definition."""

import re

import pytest

from stormledger.catalog import QUERIES
from stormledger.definitions import has_sql_definition
from stormledger.schemas import INPUT_TABLES
from tests.comparing import assert_same_rows, run_sql_definition, get_executed_plan
from tests.rows import write_input_tables

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]

# Queries that must return rows even for empty inputs, plus the jobs with the most steps.
EMPTY_INPUT_QUERIES = [
    "daily_refresh_job",
    "warehouse_test_gate",
    "forecast_overview_dashboard",
    "weather_outage_correlation",
    "source_column_profile",
    "persistence_backtest",
    "weather_lag_correlation",
    "risk_rule_scorecard",
    "outage_storm_clusters",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward, name):
    expected = run_sql_definition(name, awkward)
    assert expected.num_rows
    result = QUERIES[name](spark, awkward)
    assert_same_rows(result, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result)
    )


@pytest.mark.parametrize(
    "name", ["outage_ingest_job", "warehouse_model_build", "county_forecast_job"]
)
def test_matches_sql_on_sample_tables(spark, samples, name):
    input_dir = str(samples / "sf0.001")
    assert_same_rows(
        QUERIES[name](spark, input_dir), run_sql_definition(name, input_dir)
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_matches_sql_on_empty_tables(spark, inputs, name):
    write_input_tables(inputs, **dict.fromkeys(INPUT_TABLES, []))
    assert_same_rows(QUERIES[name](spark, inputs), run_sql_definition(name, inputs))
