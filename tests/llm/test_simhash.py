"""Tests for SimHash fingerprints and near-duplicate groups, using all-pairs comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stormledger.llm.simhash import (
    build_blocking_keys,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.comparing import assert_rows, get_executed_plan, tuples
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_df,
    edge_case_documents,
    generate_words,
    text,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(content: str | None) -> int:
    words = (content or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in range(max(len(words) - 3, bool(words)))
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def groups(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def group_by_hamming_distance(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset]:
    return groups(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def test_fingerprints_four_bits_apart_share_a_blocking_key():
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 4)],
        np.uint64,
    )
    assert np.any(
        [differences & np.uint64(mask) == 0 for _, mask in build_blocking_keys(4)],
        axis=0,
    ).all()


@pytest.mark.parametrize(
    ("distance", "tile"), [(0, 100), (1, 100), (4, 100), (4, 3), (7, 5)]
)
def test_spanning_edges_produce_same_components_as_all_pairs(spark, distance, tile):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(15):
            bits ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice([1, distance, distance + 1])
                )
            )
            fingerprints.add(to_signed_int64(bits))
    edges_df = find_spanning_edges(
        create_df(spark, list(zip(fingerprints)), "fingerprint bigint"), distance, tile
    )
    assert groups(fingerprints, tuples(edges_df)) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = {
        to_signed_int64(1 << a | 1 << b) for a, b in combinations(range(64), 2)
    }
    edges = tuples(
        find_spanning_edges(
            create_df(spark, list(zip(fingerprints)), "fingerprint bigint")
        )
    )
    assert len(set(groups(fingerprints, edges).values())) == 1
    assert len(edges) < 25 * len(fingerprints)


def test_blocking_keys_and_group_labels_are_not_broadcast(spark):
    fingerprints_df = spark.range(1000).selectExpr("xxhash64(id) AS fingerprint")
    assert "Broadcast" not in get_executed_plan(find_spanning_edges(fingerprints_df))
    docs_df = create_df(spark, [(1, text(1, 60)), (2, text(1, 60)), (3, text(2, 60))])
    assert "Broadcast" not in get_executed_plan(find_near_duplicate_groups(docs_df))


def test_groups_match_reference_on_duplicates_near_duplicates_and_edge_cases(spark):
    words, rows = generate_words(1, 600), edge_case_documents()
    for i in range(40):
        words[i * 15] = "edited"
        rows.append((200 - i, " ".join(words)))
    rows += [
        (300, text(2, 80)),
        (301, text(2, 80).replace(" ", "\n").replace("t", "T")),
        (None, text(2, 80)),
    ]

    fingerprints = [reference_simhash(content) for _, content in rows]
    components = group_by_hamming_distance(set(fingerprints), 4)

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            {
                doc_id
                for (doc_id, _), candidate in zip(rows, fingerprints)
                if candidate in components[fingerprint]
            }
            - {None},
            default=None,
        )

    expected = [
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert_rows(find_near_duplicate_groups(create_df(spark, rows)), expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    unique_rows = [
        (1, text(1, 60), "a", 1),
        (1, text(2, 60), "b", 2),
        (None, text(3, 60), None, None),
        (7, None, "c", 3),
    ]
    duplicates = [
        unique_rows[0],
        unique_rows[2],
        (2, text(1, 60), "d", 4),
        (None, text(2, 60), "e", 5),
        (8, " ", "f", 6),
    ]
    assert_rows(
        drop_near_duplicates(
            create_df(
                spark,
                unique_rows + duplicates,
                f"{DOCUMENT_SCHEMA}, first string, doc_rank int",
            )
        ),
        unique_rows,
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_df(spark, [])).count() == 0
