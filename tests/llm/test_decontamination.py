"""Tests for benchmark decontamination, using a brute-force search as the reference."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormledger.llm.decontamination import (
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from stormledger.llm.suffix_automaton import build_automaton
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_df,
    edge_case_documents,
    generate_words,
    text,
)

ITEM_SCHEMA = "item_id bigint, text string"
WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def words(content: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").encode().lower()
        )
    )


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], thresholds: MatchThresholds
) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, content in items:
        tokens = words(content)
        size = thresholds.window_length(len(tokens))
        for start in range(len(tokens) - size + 1):
            item_ids_by_ngram.setdefault(tokens[start : start + size], set()).add(
                "" if item_id is None else str(item_id)
            )
    results = []
    for doc_id, content in rows:
        tokens = words(content)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - size + 1):
                if item_ids := item_ids_by_ngram.get(tokens[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                ",".join(sorted(matched_item_ids)),
            )
        )
    return results


def assert_matches_brute_force(
    spark,
    rows: list[tuple],
    items: list[tuple],
    thresholds: MatchThresholds = MatchThresholds(),
    **options,
) -> None:
    contamination_df = find_contamination(
        create_df(spark, rows),
        create_df(spark, items, ITEM_SCHEMA),
        thresholds,
        **options,
    )
    assert_rows(
        contamination_df.selectExpr(
            "doc_id", "n_words", "n_hit", "concat_ws(',', item_ids)"
        ),
        brute_force_contamination(rows, items, thresholds),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(WORD_LISTS, max_size=4), WORD_LISTS)
def test_automaton_finds_longest_match_at_each_position(items, doc_words):
    ngrams = {
        (),
        *(
            tuple(item[start:end])
            for item in items
            for end in range(len(item) + 1)
            for start in range(end)
        ),
    }
    expected = [
        max(n for n in range(end + 1) if tuple(doc_words[end - n : end]) in ngrams)
        for end in range(1, len(doc_words) + 1)
    ]
    assert (
        build_automaton(items, [3] * len(items)).longest_matches(doc_words)[1].tolist()
        == expected
    )


def test_long_match_length_is_not_truncated():
    item = [word.encode() for word in generate_words(1, 1000)]
    assert build_automaton([item], [10]).longest_matches(item)[1].tolist() == list(
        range(1, 1001)
    )


def test_matches_brute_force_on_injected_items_and_edge_cases(spark):
    item = generate_words(1, 30)
    items = [
        (9, " ".join(item)),
        (10, " ".join(item[5:20])),
        (2, "Two words"),
        (None, "negative"),
    ]
    items += [
        items[0],
        (3, None),
        (4, "?!"),
        (2, " ".join(generate_words(0, 200_000)[-12:])),
    ]
    injected = [
        item[:9],
        item[9:12],
        item[:10],
        [word.capitalize() + "," for word in item],
        item[:12] + item[13:],
    ]
    rows = edge_case_documents() + [
        (100 + i, "\n".join(doc_words)) for i, doc_words in enumerate(injected)
    ]
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize(
    ("limits", "size"),
    [
        (MatchThresholds(6), 10**6),
        (MatchThresholds(6), 150),
        (MatchThresholds(8, 0.6), 10**6),
    ],
)
def test_matches_brute_force_on_random_overlapping_texts(spark, limits, size):
    rng = random.Random(1)
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(3, 14))))
        for item_id in range(20)
    ]
    rows = [
        (i % 90, " ".join(rng.choices("abcd", k=rng.randrange(60)))) for i in range(100)
    ]
    assert_matches_brute_force(
        spark, rows + rows[:3], items, limits, bytes_per_automaton=size
    )


def test_removes_contaminated_spans_and_drops_mostly_contaminated_documents(spark):
    item = text(1, 12)
    other_item_words = generate_words(2, 12)
    benchmark_df = create_df(
        spark, [(1, item), (2, " ".join(other_item_words))], ITEM_SCHEMA
    )
    prefix = f"{text(3, 20)}: {' '.join(other_item_words[:6])}"
    suffix = f"{' '.join(other_item_words[6:])}.\n"
    expected_text = f"{prefix} […] {suffix}"
    clean_rows = [(3, text(4, 30), 7, "x"), (None, None, None, None)]
    rows = [
        (1, f"{prefix} {item} {suffix}", 0, "x"),
        (2, f"Question: {item}", 0, "x"),
        *clean_rows,
    ]
    cleaned_df = decontaminate(
        create_df(spark, rows, f"{DOCUMENT_SCHEMA}, n_chars bigint, findings string"),
        benchmark_df,
    )
    assert_rows(cleaned_df, [(1, expected_text, len(expected_text), "x"), *clean_rows])
    assert find_contamination(cleaned_df, benchmark_df).filter("n_hit > 0").count() == 0


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [])
    assert_matches_brute_force(spark, [], [(1, "some words")])
