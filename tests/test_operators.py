"""Tests for generic operators against brute-force results, with low thresholds to exercise large-data code paths."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators.checks import (
    DataQualityError,
    NotNull,
    Unique,
    enforce_checks,
    run_checks,
)
from stormledger.operators.components import connected_components
from stormledger.operators.joins import fan_out_join, lookup_join, split_by_bloom_filter
from stormledger.operators.latest import get_latest_records
from stormledger.operators.proximity import find_recent_neighbours
from stormledger.operators.running import exact_median
from stormledger.operators.series import explode_range
from tests.comparing import assert_rows, get_executed_plan, tuples


def create_df(spark, rows: list[tuple], column_names: str) -> DataFrame:
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*rows)))))
    )


def test_lookup_join_allows_aqe_skew_handling(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=4).selectExpr(
        "IF(id % 4 = 0, id, 0) AS key", "xxhash64(id) AS noise"
    )
    joined = lookup_join(
        skewed_df, spark.range(1000).groupBy(F.col("id").alias("key")).count(), ["key"]
    )
    assert joined.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(joined)


@pytest.mark.parametrize(("words", "most"), [(1, 10_000), (1024, 450)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, words, most
):
    probe_df = spark.range(10_000).selectExpr("nullif(id % 5000, 1) AS key", "id")
    build_df = spark.range(0, 5000, 25).selectExpr("id AS key")
    candidates, unmatched = map(
        tuples, split_by_bloom_filter(probe_df, build_df, ["key"], words)
    )
    assert_rows(probe_df, candidates + unmatched)
    assert all(key is None or key % 25 for key, _ in unmatched)
    assert len(candidates) <= most
    assert [
        df.count()
        for df in split_by_bloom_filter(probe_df, build_df.limit(0), ["key"], words)
    ] == [0, 10_000]


def test_get_latest_records_deduplicates_before_shuffle(spark):
    latest = get_latest_records(
        spark.range(100).selectExpr("id % 2 AS key", "id", "string(id) AS text"),
        ["key"],
        ["id"],
    )
    assert_rows(latest, [(0, 98, "98"), (1, 99, "99")])
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_executed_plan(latest)
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_fan_out_join_emits_each_pair_once(spark):
    left = (
        [("hot", 0)] * 9
        + [("hot", i) for i in range(5)]
        + [("cold", 1), ("alone", 2), (None, 3)]
    )
    right = (
        [("hot", 0)] * 4
        + [("hot", None)] * 3
        + [("cold", 5), ("cold", 6), (None, 8)]
        + [("orphan", 7)] * 12
    )
    expected = [
        (key, a, b)
        for key, a in left
        for b in [b for right_key, b in right if key is not None and right_key == key]
        or [None]
    ]
    assert_rows(
        fan_out_join(
            create_df(spark, left, "key a"),
            create_df(spark, right, "key b"),
            "key",
            tile_rows=3,
        ),
        expected,
    )


def test_explode_range_handles_multi_chunk_and_empty_ranges(spark):
    ranges = create_df(spark, [(-3, 9000), (5, 5), (2, 1), (None, 4)], "low high")
    assert_rows(
        explode_range(ranges, "n", "low", "high").select("n"),
        [(n,) for n in [*range(-3, 9001), 5]],
    )


def test_exact_median_of_weighted_values(spark):
    rng = random.Random(3)
    groups = {
        size: [rng.choice([-(10**9), -40, -1, 0, 3, 5000, 5001]) for _ in range(size)]
        for size in range(1, 12)
    }
    counts = [
        (size, value, count)
        for size, values in groups.items()
        for value, count in Counter(values).items()
    ]
    medians = exact_median(
        create_df(spark, counts, "key value weight"),
        ["key"],
        "value",
        "weight",
        "median",
    )
    assert_rows(
        medians, [(size, float(np.median(values))) for size, values in groups.items()]
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = range(-100, 100)
    star = range(1000, 1100)
    ring = range(2000, 2010)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[50]) for leaf in star),
        *zip(ring, [*ring[1:], ring[0]]),
    ]
    members = defaultdict(set)
    for node, component in tuples(
        connected_components(create_df(spark, edges * 2, "a b"), edges_per_task=100)
    ):
        members[component].add(node)
    assert sorted(map(sorted, members.values())) == [
        list(chain),
        list(star),
        list(ring),
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_recent_neighbours_match_brute_force_with_spatial_skew(spark):
    rng = random.Random(5)
    points = (
        [(3.0, 3.0)] * 300
        + [(rng.uniform(-5, 19), rng.uniform(0, 19)) for _ in range(1000)]
        + [(90.0, 0.0)]
    )
    events = [
        (f"e{i:03d}", rng.randrange(40) * 500, x, y, 1.0)
        for i, (x, y) in enumerate(points)
    ]
    expected = []
    for event_id, event_time, *point in events:
        recent = (event for event in events if 0 < event_time - event[1] <= 5000)
        neighbours = [
            (-other_time, other_id)
            for other_id, other_time, *other_point in recent
            if math.dist(point, other_point) <= 10
        ]
        if neighbours:
            expected.append(
                (
                    event_id,
                    event_time,
                    len(neighbours),
                    -min(neighbours)[0],
                    min(neighbours)[1],
                )
            )
    events_df = create_df(spark, events, "id second x y z")
    assert_rows(
        find_recent_neighbours(
            events_df, radius=10, seconds=5000, crowded_pairs=10_000, tile_rows=200
        ),
        expected,
    )


def test_all_checks_run_and_any_failure_fails_quality_gate(spark):
    models = {
        "good": spark.range(3),
        "bad": create_df(spark, [(1,), (1,), (1,), (2,), (None,), (None,)], "id"),
    }
    results = run_checks(
        models, [NotNull("bad", "id"), Unique("bad", "id"), Unique("good", "id")]
    )
    assert_rows(
        results.select(
            "model", "test", "checked_rows", "failures", "should_error", "gate_passed"
        ),
        [
            ("bad", "not_null", 6, 2, True, False),
            ("bad", "unique", 6, 1, True, False),
            ("good", "unique", 3, 0, False, False),
        ],
    )
    with pytest.raises(DataQualityError, match="bad.id"):
        enforce_checks(results)
    enforce_checks(results.filter("model = 'good'"))
