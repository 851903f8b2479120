"""Tests for parsing feed responses and cleaning features. The malformed bodies are synthetic."""

import json
import re
from datetime import datetime

import pytest

from stormledger.plans.feeds.responses import feature_extract, response_audit
from stormledger.plans.polls.cleaning import clean_features, outage_clean
from tests.comparing import assert_rows, get_executed_plan, count_rows_by_task
from tests.rows import feature, write_input_tables, feed_feature, response


def test_string_fields_preserve_number_literals_and_invalid_numeric_fields_are_null(
    spark, inputs
):
    body = r"""{"features": [
        {"attributes": {"OBJECTID": 1, "ImpactedCustomers": 12.70, "Cause": "say \"Cause\": 1.0", "x": 1e2}},
        {"attributes": {"OBJECTID": "2", "ImpactedCustomers" : 1E3, "Cause": "ñ ", "x": "NaN"}},
        {"attributes": {"OBJECTID": 2.5, "ImpactedCustomers": -0, "cause": "other case", "x": 1e999}},
        {"attributes": {"OBJECTID": 9223372036854775808, "ImpactedCustomers": null, "x": true}},
        7, {"attributes": {"OBJECTID": 1e3}}, {"attributes": {"OBJECTID": 1000.0}},
        {"attributes": {"OBJECTID": 15e-1}}, {"attributes": {"OBJECTID": 1e19}}]}"""
    write_input_tables(inputs, outage_responses=[response(1, body)])
    assert_rows(
        feature_extract(spark, inputs).select(
            "feature_index", "objectid", "impactedcustomers", "cause", "x"
        ),
        [
            (0, 1, "12.70", 'say "Cause": 1.0', 100.0),
            (1, None, "1E3", "ñ ", None),
            (2, None, "-0", None, None),
            (3, None, None, None, None),
            (4, None, None, None, None),
            (5, 1000, None, None, None),
            (6, 1000, None, None, None),
            (7, None, None, None, None),
            (8, None, None, None, None),
        ],
    )


def test_parsing_is_invariant_to_key_order_indentation_and_escapes(spark, inputs):
    def escape_unicode(match: re.Match) -> str:
        return '"' + "".join(rf"\u{ord(char):04X}" for char in match[1]) + '"'

    document = {
        "features": [
            feed_feature(County="PEÑA", ImpactedCustomers=12.0)
            | {"geometry": {"x": 1.5, "y": 2}}
        ]
    }
    unescaped_body = json.dumps(document, ensure_ascii=False)
    bodies = [
        unescaped_body,
        json.dumps(document, indent=3, sort_keys=True),
        re.sub('"([^"]*)"', escape_unicode, unescaped_body),
    ]
    write_input_tables(
        inputs,
        outage_responses=[
            response(response_id, body) for response_id, body in enumerate(bodies)
        ],
    )
    records = feature_extract(spark, inputs).select(
        "objectid", "impactedcustomers", "county", "geometry_y"
    )
    assert_rows(records, [(1, "12.0", "PEÑA", 2.0)] * 3)


def test_body_must_be_single_strict_json_object(spark, inputs):
    valid = json.dumps({"features": [feed_feature()]})
    verdicts = {
        f"\n {valid}\n": "ok",
        valid.replace('"OBJECTID": 1', '"OBJECTID": 1, "OBJECTID": 2'): "ok",
        valid.replace("StartDate", "startdate"): "missing_required",
        '{"error": {"code": 400}, "features": []}': "empty",
        '{"error": {"code": 400}, "features": 3}': "service_error",
    }
    malformed = [
        valid + valid,
        f"{valid},{valid}",
        valid + "}",
        valid + "]}",
        valid[:-1],
        valid.replace('"', "'"),
        "null",
        "3",
    ]
    malformed += [
        valid.replace("null", "NaN"),
        valid.replace("10", "010"),
        valid.replace("}]", "},]"),
    ]
    malformed += [
        valid + '],"x":[1',
        valid + '],"complete":true} junk',
        valid + '],"documents":[' + valid,
        valid + ",{}]}",
    ]
    verdicts |= dict.fromkeys(malformed, "malformed")
    write_input_tables(
        inputs,
        outage_responses=[
            response(response_id, body) for response_id, body in enumerate(verdicts)
        ],
    )
    assert_rows(
        response_audit(spark, inputs).select("response_id", "verdict"),
        list(enumerate(verdicts.values())),
    )


def test_cleaning_needs_only_the_three_required_columns(spark):
    features = spark.sql(
        "SELECT 1L AS feature_id, 0L AS StartDate, 1999L AS EstimatedRestoreDate, '3.5' AS ImpactedCustomers, 9 AS Crew"
    )
    epoch = datetime(1970, 1, 1)
    expected = (
        1,
        None,
        None,
        "Unknown",
        epoch,
        epoch.replace(second=1),
        "Unknown",
        3,
        "Unknown",
        "Unknown",
        None,
    )
    assert_rows(clean_features(features), [expected])
    with pytest.raises(ValueError, match="EstimatedRestoreDate"):
        clean_features(features.drop("EstimatedRestoreDate"))


def test_deduplicates_redelivered_features_in_bounded_partitions(
    spark, inputs, monkeypatch
):
    monkeypatch.setattr(
        "stormledger.operators.series.ROWS_PER_TASK", 100, raising=False
    )
    cleaned_df = outage_clean(
        spark,
        write_input_tables(
            inputs, outage_features=[feature(i % 3000) for i in range(3100)]
        ),
    )
    partition_sizes = count_rows_by_task(cleaned_df)
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 150
    _, pre_shuffle_plan = get_executed_plan(cleaned_df).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
