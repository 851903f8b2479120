"""Detect and redact benchmark contamination in training text.

Documents and benchmark items are split into words: runs of letters, digits and non-ASCII characters, with A-Z
lowercased. Each document is scanned with a broadcast suffix automaton of the items, which avoids shuffling the
corpus. A benchmark too large for one automaton is sharded, with one pass over the corpus per shard.

Documents with null text or no words are clean, and such items match nothing. Items sharing an id count as one, and
a null item id becomes the empty string. Results depend only on a document's text, so null ids and duplicates are safe.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    join_document_attributes,
    unique_column_name,
    with_updated_text,
)
from stormledger.llm.ragged import lengths_to_offsets
from stormledger.llm.suffix_automaton import SuffixAutomaton, build_automaton
from stormledger.llm.tasks import map_texts, broadcast_with_worker_cache
from stormledger.llm.words import NORMALIZED_BYTE_TABLE, replace_word_spans, merge_spans
from stormledger.sources.scratch import materialize

# About 700,000 words: 400 MB to build the automaton, and 40 MB to broadcast it.
BYTES_PER_AUTOMATON = 4 << 20
# The marker counts as a word, so the words on either side of it cannot form a new match.
REDACTION_MARKER = "[…]"

_FINDING_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "longest_match": "bigint",
    "hit_spans": "array<struct<start bigint, end bigint>>",
    "item_ids": "array<string>",
}


class MatchThresholds(NamedTuple):
    """Contamination thresholds: a match must reach ``min_words`` words or cover ``min_coverage`` of its item."""

    min_words: int = 10
    min_coverage: float = 1.0

    def window_length(self, n_item_words: int) -> int:
        """Return the minimum match length, in words, that counts as contamination for an item of this length."""
        return max(1, min(self.min_words, math.ceil(self.min_coverage * n_item_words)))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Add columns describing each document's overlap with a benchmark of ``item_id`` and ``text`` rows.

    Adds or overwrites ``n_words``, ``n_hit`` (contaminated word count), ``hit_spans`` (end-exclusive word offsets),
    ``item_ids`` (sorted ids of leaked items) and ``longest_match`` (against any item, even below the thresholds).
    """
    findings_col = unique_column_name(docs, "findings")
    scanned_df = _with_scan_results(
        docs, findings_col, benchmark, thresholds, bytes_per_automaton
    )
    return scanned_df.withColumns(
        {field: F.col(findings_col)[field] for field in _FINDING_FIELDS}
    ).drop(findings_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_hit_share: float = 0.5,
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Replace contaminated spans with ``REDACTION_MARKER`` and drop heavily contaminated documents.

    A document is dropped if its fraction of contaminated words exceeds ``max_hit_share``.
    The columns stay the same, and clean documents are unchanged.
    """
    findings_col = unique_column_name(docs, "findings")
    findings = F.col(findings_col)
    scanned_df = _with_scan_results(
        docs, findings_col, benchmark, thresholds, bytes_per_automaton
    )
    filtered_df = scanned_df.filter(
        findings["n_hit"] <= max_hit_share * findings["n_words"]
    )
    return with_updated_text(filtered_df, findings["text"]).drop(findings_col)


def _with_scan_results(
    docs: DataFrame,
    output_col: str,
    benchmark: DataFrame,
    thresholds: MatchThresholds,
    bytes_per_automaton: int,
) -> DataFrame:
    """Add a struct of ``_FINDING_FIELDS`` and the redacted text. The final pass merges the earlier passes' findings."""
    items_df = benchmark.filter(F.col("text").isNotNull()).select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.col("text").cast("binary"),
    )
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length("item_id") + F.octet_length("text") + 1)
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / bytes_per_automaton)
    *prior_shards, last_shard = (
        items_df.filter(F.pmod(F.xxhash64("*"), F.lit(n_shards)) == i)
        for i in range(n_shards)
    )
    if not prior_shards:
        return docs.withColumn(
            output_col,
            _build_scan_column(last_shard, thresholds, F.lit(None).cast("string")),
        )

    def scan_shard(shard: DataFrame) -> DataFrame:
        findings = _build_scan_column(
            shard, thresholds, F.lit(None).cast("string")
        ).alias("found")
        findings_df = docs.select(*document_key(), findings).withColumn(
            "found", F.col("found").dropFields("text")
        )
        return materialize(findings_df, "contamination")

    prior_findings_df = (
        reduce(DataFrame.union, map(scan_shard, prior_shards))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set("found").alias("all"))
    )
    return join_document_attributes(
        docs, prior_findings_df, output_col, "left"
    ).withColumn(
        output_col, _build_scan_column(last_shard, thresholds, F.col(output_col)["all"])
    )


def _build_scan_column(
    items_df: DataFrame, thresholds: MatchThresholds, prior_findings: Column
) -> Column:
    """Build a column that scans the text with one automaton and merges in the ``prior_findings`` array."""
    get_index = _broadcast_automaton(items_df, thresholds)

    def scan_batch(
        texts: list[bytes], prior_findings: list[list[dict] | None]
    ) -> list[tuple]:
        automaton, item_ids = get_index()
        # The empty word is a sentinel: no item contains it, so matches cannot cross document boundaries.
        words = [
            [*text.translate(NORMALIZED_BYTE_TABLE).split(), b""] for text in texts
        ]
        offsets = lengths_to_offsets([len(doc_words) for doc_words in words])
        states, match_lengths = automaton.longest_matches(
            list(chain.from_iterable(words))
        )
        hit_ends, windows = automaton.occurrences(states, match_lengths)
        longest_matches = np.maximum.reduceat(match_lengths, offsets[:-1]).tolist()
        hit_offsets = np.searchsorted(hit_ends, offsets).tolist()

        results = []
        for i, text in enumerate(texts):
            doc_hits = slice(hit_offsets[i], hit_offsets[i + 1])
            spans, leaked_ids = [], set()
            if doc_hits.start < doc_hits.stop:
                span_ends = hit_ends[doc_hits] + 1 - offsets[i]
                spans += zip(
                    (span_ends - automaton.window_lengths[windows[doc_hits]]).tolist(),
                    span_ends.tolist(),
                )
                leaked_ids.update(
                    item_ids[item_index]
                    for item_index in automaton.holders(windows[doc_hits])
                )
            for finding in prior_findings[i] or ():
                spans += ((span["start"], span["end"]) for span in finding["hit_spans"])
                leaked_ids.update(finding["item_ids"])
                longest_matches[i] = max(longest_matches[i], finding["longest_match"])
            spans = merge_spans(spans)
            redacted_text = (
                replace_word_spans(
                    text, spans, NORMALIZED_BYTE_TABLE, REDACTION_MARKER.encode()
                ).decode(errors="replace")
                if spans
                else None
            )
            n_hit = sum(end - start for start, end in spans)
            results.append(
                (
                    len(words[i]) - 1,
                    n_hit,
                    longest_matches[i],
                    spans,
                    sorted(leaked_ids),
                    redacted_text,
                )
            )
        return results

    fields_ddl = ", ".join(
        f"{field} {data_type}" for field, data_type in _FINDING_FIELDS.items()
    )
    return map_texts(scan_batch, f"{fields_ddl}, text string", "text", prior_findings)


def _broadcast_automaton(
    items_df: DataFrame, thresholds: MatchThresholds
) -> Callable[[], tuple[SuffixAutomaton, list[str]]]:
    """Build the automaton for one size-limited benchmark shard and broadcast it with the item ids."""
    rows = items_df.distinct().collect()
    words = [bytes(row.text).translate(NORMALIZED_BYTE_TABLE).split() for row in rows]
    automaton = build_automaton(
        words, [thresholds.window_length(len(item_words)) for item_words in words]
    )
    payload = tuple(automaton), [row.item_id for row in rows]
    return broadcast_with_worker_cache(
        items_df.sparkSession,
        payload,
        lambda parts: (SuffixAutomaton(*parts[0]), parts[1]),
    )
