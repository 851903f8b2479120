"""Tests for document quality metrics, filtering policies and rule ablation."""

import random
import re
from collections import Counter

from stormledger.llm.quality import (
    BASE_POLICY,
    QUALITY_RULES,
    QualityPolicy,
    ablate_rules,
    apply_policy,
    keep_good_documents,
    compute_quality_metrics,
)
from tests.comparing import assert_rows, get_executed_plan
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    create_df,
    edge_case_documents,
    generate_words,
    text,
)

# Synthetic low-quality texts, each keyed by the only rule it fails.
LOW_QUALITY_TEXTS = {
    "too_short": text(1, 49),
    "repeated_phrases": " ".join(generate_words(2, 40) * 2),
    "repeated_lines": "\n".join(
        text(seed, 30) + "\nShare\nReply" for seed in range(10, 20)
    ),
    "many_symbols": " ".join(f"{word}#" for word in generate_words(3, 80)),
    "short_words": " ".join(
        random.Random(4).choices("abcdefghijklmnopqrstuvwxyz", k=80)
    ),
    "long_words": " ".join(word * 3 for word in generate_words(5, 80)),
    "few_letters": " ".join(str(number) for number in range(1000, 1080)),
    "shouting": text(6, 80).upper(),
}


def reference_quality_metrics(content: str | None) -> tuple:
    content = content or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", content)
    lines = [line for line in content.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(content.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é😀", "#", " ", " ", "\n", "\r\n"]
    rows = edge_case_documents() + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(80)
    ]
    rows += [(200, "a a a"), (201, "a a a a"), (202, "spam " * 100_000)]
    metrics_df = compute_quality_metrics(create_df(spark, rows))
    actual_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows(
        actual_df,
        [(doc_id, *reference_quality_metrics(content)) for doc_id, content in rows],
    )


def test_each_rule_sets_its_bit_and_policies_enforce_different_rules(spark):
    metrics_df = compute_quality_metrics(
        create_df(
            spark,
            [
                *((rule.bit, LOW_QUALITY_TEXTS[rule.name]) for rule in QUALITY_RULES),
                (99, text(7, 50)),
            ],
        )
    )
    expected = [
        (rule.bit, 1 << rule.bit, False, rule.name) for rule in QUALITY_RULES
    ] + [(99, 0, True, "")]
    assert_rows(
        apply_policy(metrics_df).selectExpr(
            "doc_id", "failed_rules", "kept", "concat_ws(',', reasons)"
        ),
        expected,
    )
    assert_rows(
        apply_policy(metrics_df, BASE_POLICY)
        .filter("NOT kept")
        .select("doc_id", "policy_version"),
        [(0, 1), (1, 1)],
    )


def test_ablation_toggles_one_rule_at_a_time(spark):
    rows = [(0b00, 10), (0b00, 20), (0b01, 3), (0b11, 4), (0b100, 50)]
    metrics_df = create_df(spark, rows, "failed_rules bigint, n_words bigint")
    ablation_df = ablate_rules(
        metrics_df, [QualityPolicy(7, ("too_short", "repeated_phrases"))]
    ).filter("failing_docs > 0")
    assert_rows(
        ablation_df,
        [
            (7, "too_short", True, 2, 3, 80, 4, 83, 0b01),
            (7, "repeated_phrases", True, 1, 3, 80, 3, 80, 0b11),
            (7, "repeated_lines", False, 1, 3, 80, 2, 30, 0b100),
        ],
    )


def test_filter_preserves_columns_with_conflicting_names(spark):
    rows = [
        (1, text(1, 60), "m", "k", "d"),
        (2, "short", "m", "k", "d"),
        (None, text(2, 60), None, None, None),
    ]
    docs_df = create_df(
        spark, rows, f"{DOCUMENT_SCHEMA}, Measured string, kept string, `a.b` string"
    )
    assert_rows(keep_good_documents(docs_df), [rows[0], rows[2]])


def test_filter_computes_metrics_once_without_python_udfs_or_shuffles(spark):
    plan = get_executed_plan(
        keep_good_documents(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert plan.count("sort_array") == 1
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_input_returns_empty_policy_and_ablation_results(spark):
    metrics_df = compute_quality_metrics(create_df(spark, []))
    assert apply_policy(metrics_df).count() == ablate_rules(metrics_df).count() == 0
