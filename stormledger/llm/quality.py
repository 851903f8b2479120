"""Rule-based document quality filtering, with failures recorded in a bitmask.

All metrics and rules are evaluated in a single pass over the text, and each rule sets its own bit in
``failed_rules``. A policy is a mask over those bits, so changing the policy or running a rule ablation
needs only the small metrics table, not the corpus. Everything here runs inside the JVM.

Words are delimited by ASCII whitespace. Null or empty text has no words and fails ``too_short``. Rows are
evaluated independently, so null ids and duplicates each get an output row, and empty input gives empty output.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.documents import unique_column_name
from stormledger.llm.words import split_words

PHRASE_WORDS = 3


class QualityRule(NamedTuple):
    """A rule for rejecting documents. Persisted bitmasks depend on ``bit``, so assign a new one if the rule changes."""

    bit: int
    name: str
    fails_when: Callable[[Column], Column]


QUALITY_RULES = (
    QualityRule(0, "too_short", lambda doc: doc.n_words < 50),
    QualityRule(
        1, "repeated_phrases", lambda doc: 100 * doc.n_repeat_words > 50 * doc.n_words
    ),
    QualityRule(
        2, "repeated_lines", lambda doc: 100 * doc.n_dup_lines > 50 * doc.n_lines
    ),
    QualityRule(3, "many_symbols", lambda doc: 100 * doc.n_symbols > 10 * doc.n_words),
    QualityRule(4, "short_words", lambda doc: doc.word_chars < 2 * doc.n_words),
    QualityRule(5, "long_words", lambda doc: doc.word_chars > 12 * doc.n_words),
    QualityRule(
        6, "few_letters", lambda doc: 100 * doc.n_letters < 50 * doc.word_chars
    ),
    QualityRule(7, "shouting", lambda doc: 100 * doc.n_capitals > 60 * doc.n_letters),
)


class QualityPolicy(NamedTuple):
    """A versioned set of enabled quality rules."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """Bitmask of the enabled rules."""
        flags_by_name = {rule.name: 1 << rule.bit for rule in QUALITY_RULES}
        return sum(flags_by_name[name] for name in set(self.rules))

    def accepts(self, failed_rules: Column) -> Column:
        """Return whether a document passes all enabled rules."""
        return failed_rules.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "many_symbols",
        "short_words",
        "long_words",
        "few_letters",
        "shouting",
    ),
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, text metrics and ``failed_rules`` for each document. Other input columns are ignored."""
    metrics_df = docs.select(
        "doc_id", _compute_text_metrics(F.col("text")).alias("measured")
    )
    return metrics_df.select(
        "doc_id",
        "measured.*",
        _failed_rules_mask(F.col("measured")).alias("failed_rules"),
    )


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``reasons`` (the names of the enabled rules that failed)."""
    failed_rules = F.col("failed_rules")
    reasons = (
        F.when(_has_bit(failed_rules, rule), rule.name)
        for rule in QUALITY_RULES
        if rule.name in policy.rules
    )
    return metrics_df.withColumns(
        {
            "kept": policy.accepts(failed_rules),
            "policy_version": F.lit(policy.version),
            "reasons": F.array_compact(F.array(*reasons)),
        }
    )


def keep_good_documents(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Filter to the documents that pass the policy, leaving their columns unchanged. Requires no shuffle."""
    metrics_col = unique_column_name(docs, "measured")
    is_accepted = policy.accepts(_failed_rules_mask(F.col(metrics_col)))
    return (
        docs.withColumn(metrics_col, _compute_text_metrics(F.col("text")))
        .filter(is_accepted)
        .drop(metrics_col)
    )


def ablate_rules(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the documents and words retained before and after toggling the rule.

    ``fails_with`` is a bitmask of the rules that fail whenever this one does, which helps identify redundant rules.
    The metrics are pre-aggregated to one row per distinct ``failed_rules`` value.
    """
    counts_df = metrics_df.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.name in policy.rules).alias("in_policy"),
            F.lit(policy.mask).cast("bigint").alias("mask"),
            F.lit(1 << rule.bit).cast("bigint").alias("flag"),
        )
        for policy in policies
        for rule in QUALITY_RULES
    ]
    return (
        counts_df.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule", "in_policy")
        .agg(
            F.expr("sum(if(failed_rules & flag != 0, docs, 0)) AS failing_docs"),
            F.expr("sum(if(failed_rules & mask = 0, docs, 0)) AS kept_docs"),
            F.expr("sum(if(failed_rules & mask = 0, words, 0)) AS kept_words"),
            F.expr(
                "sum(if(failed_rules & (mask ^ flag) = 0, docs, 0)) AS kept_docs_if_switched"
            ),
            F.expr(
                "sum(if(failed_rules & (mask ^ flag) = 0, words, 0)) AS kept_words_if_switched"
            ),
            F.expr(
                "bit_and(failed_rules) FILTER (WHERE failed_rules & flag != 0) AS fails_with"
            ),
        )
    )


def _has_bit(failed_rules: Column, rule: QualityRule) -> Column:
    return failed_rules.bitwiseAND(1 << rule.bit) != 0


def _failed_rules_mask(metrics: Column) -> Column:
    flags = (
        F.shiftleft(rule.fails_when(metrics).cast("bigint"), rule.bit)
        for rule in QUALITY_RULES
    )
    return reduce(lambda mask, flag: mask.bitwiseOR(flag), flags)


def _compute_text_metrics(text: Column) -> Column:
    """Return a generator expression that yields one struct of text metrics.

    The optimizer would inline a regular expression into every filter and column that references one of its
    fields, whereas a generator is evaluated once per row.
    """
    text = F.coalesce(text, F.lit(""))
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )

    def count_chars(exclude: str) -> Column:
        return F.length(F.regexp_replace(text, f"{exclude}+", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars(exclude="[^#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > PHRASE_WORDS, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_letters": count_chars(exclude=r"[^\p{L}\p{M}]"),
            "n_capitals": count_chars(exclude=r"\P{Lu}"),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    return F.explode(
        F.zip_with(F.array(split_words(text)), F.array(non_blank_lines), build_metrics)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""
    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS),
        lambda start: F.struct(
            F.concat_ws(
                " ", *(words[start + offset] for offset in range(PHRASE_WORDS))
            ).alias("phrase"),
            start.alias("start"),
        ),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(sorted_ngrams) - 1),
            lambda i: sorted_ngrams[i]["phrase"] == sorted_ngrams[i - 1]["phrase"],
        )
        starts = F.flatten(
            F.transform(
                duplicate_indices,
                lambda i: F.array(
                    sorted_ngrams[i - 1]["start"], sorted_ngrams[i]["start"]
                ),
            )
        )
        positions = F.transform(
            F.array_distinct(starts),
            lambda start: F.sequence(start, start + PHRASE_WORDS - 1),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    # Bind the sorted n-grams to a lambda argument so the sort runs once, however often they are referenced.
    return F.transform(F.array(F.sort_array(ngrams)), count_covered_words)[0]
