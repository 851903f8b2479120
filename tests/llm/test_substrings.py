"""Tests for substring deduplication against a brute-force reference implementation."""

import math
import random

import pytest
from pyspark.sql import functions as F

from stormledger.llm.substrings import deduplicate_substrings
from stormledger.llm.words import split_words
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_df,
    edge_case_documents,
    generate_words,
    text,
)


def brute_force_deduplicate(rows: list[tuple], min_words: int) -> list[tuple]:
    docs = [
        (
            doc_id,
            math.inf if doc_id is None else doc_id,
            (content or "").encode().split(),
        )
        for doc_id, content in rows
    ]

    def iter_ngrams(words: list[bytes]):
        return enumerate(
            b" ".join(words[pos : pos + min_words])
            for pos in range(len(words) - min_words + 1)
        )

    min_ranks = {}
    for _, rank, words in docs:
        for _, ngram in iter_ngrams(words):
            min_ranks[ngram] = min(rank, min_ranks.get(ngram, rank))
    results = []
    for doc_id, rank, words in docs:
        removed = {
            pos + offset
            for pos, ngram in iter_ngrams(words)
            if min_ranks[ngram] < rank
            for offset in range(min_words)
        }
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append((doc_id, len(words), len(removed), deduped_text.decode()))
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], min_words: int = 50, **options
) -> None:
    deduped_df = deduplicate_substrings(create_df(spark, rows), min_words, **options)
    actual_df = deduped_df.select(
        "doc_id", "n_words", "n_removed", F.concat_ws(" ", split_words(deduped_df.text))
    )
    assert_rows(actual_df, brute_force_deduplicate(rows, min_words))


def test_matches_brute_force_on_duplicates_edits_and_edge_cases(spark):
    passage = generate_words(1, 300)
    edited = generate_words(1, 300)
    edited[120], edited[200:200] = "changed", ["two", "more"]
    texts = [
        generate_words(2, 80) + passage,
        passage[:49] + generate_words(3, 60),
        generate_words(4, 60) + passage[100:150],
        edited,
        generate_words(5, 10) + edited[90:160] + generate_words(6, 10),
        passage[10:70] + generate_words(7, 5) + passage[10:70],
        generate_words(0, 200_000)[150_000:150_100],
        ["spam"] * 500,
        ["ham", *["spam"] * 2000],
        generate_words(8, 60) * 2,
    ]
    rows = [(100 + i, " ".join(words)) for i, words in enumerate(texts)]
    duplicate_id_rows = [
        rows[3],
        (300, text(9, 70)),
        (300, text(9, 80)),
        (None, text(9, 90)),
        (None, text(9, 100)),
    ]
    assert_matches_brute_force(spark, rows + duplicate_id_rows + edge_case_documents())


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "letters"),
    [(12, 3, "ab"), (6, 6, "abcd"), (7, 1, "abc")],
)
def test_matches_brute_force_on_random_small_vocabulary_texts(
    spark, configure, min_words, anchor_words, letters
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(min_words)
    rows = [
        (rng.randrange(60), " ".join(rng.choices(letters, k=rng.randrange(70))))
        for _ in range(80)
    ]
    assert_matches_brute_force(spark, rows, min_words, anchor_words=anchor_words)


def test_common_passage_is_kept_only_in_first_document(spark):
    rows = [
        (doc_id, f"{text(doc_id + 1, 20)} {text(0, 60)} {text(doc_id + 5000, 20)}")
        for doc_id in range(1500)
    ]
    assert_matches_brute_force(spark, rows)


def test_long_copy_yields_one_removed_span_and_shuffled_copy_yields_many(spark):
    words = generate_words(1, 300_000)
    shuffled = [
        word
        for start in range(299_940, -1, -60)
        for word in (*words[start : start + 60], f"seam{start}")
    ]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(["new", *words])),
        (3, " ".join(shuffled)),
    ]
    deduped_df = deduplicate_substrings(create_df(spark, rows)).selectExpr(
        "doc_id", "n_removed", "size(removed_spans)"
    )
    assert_rows(deduped_df, [(1, 0, 0), (2, 300_000, 1), (3, 300_000, 5000)])


def test_preserves_remaining_text_and_passthrough_columns(spark):
    rows = [
        (1, "a b c", 5, "x", "y"),
        (2, "Keep\n\ta  b\nc\tthis ", 18, "x", "y"),
        (3, None, None, None, None),
    ]
    docs = create_df(
        spark,
        rows,
        f"{DOCUMENT_SCHEMA}, n_chars bigint, repeats string, n_removed string",
    )
    deduped_df = deduplicate_substrings(docs, 3).selectExpr(
        "* EXCEPT (removed_spans)", "string(removed_spans)"
    )
    expected = [
        (1, "a b c", 5, "x", 0, 3, "[]"),
        (2, "Keep\n\t\tthis ", 12, "x", 3, 5, "[{1, 4}]"),
    ]
    assert_rows(deduped_df, [*expected, (3, None, None, None, 0, 0, "[]")])
    assert deduplicate_substrings(docs.limit(0)).count() == 0
