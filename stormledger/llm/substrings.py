"""Cross-document substring deduplication using seed-and-extend matching.

A window is a sequence of ``min_words`` consecutive words. A word is removed if it falls in a window that also
occurs in a document with a smaller id.

1. Winnowing assigns each window an anchor, its word n-gram with the minimum hash (Schleimer, Wilkerson
   and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003). Identical windows have
   identical anchors, and adjacent windows usually share one.
2. Each occurrence of an anchor is joined to the first occurrence, its source. A passage in a million
   documents therefore produces a million seeds rather than one per document pair.
3. Seeds are extended word by word in both directions to maximal matches. Those at least a window long are kept.
4. A window that differs from its source may still duplicate a third document. These few windows, at edits and
   passage boundaries, are compared with each other by 128-bit hash, so no duplicate is missed.

Words are split on ASCII whitespace and compared verbatim. A null text has no words and stays null. Null ids
sort last. Rows with the same id are not deduplicated against each other, nor is a text against itself.
"""

from collections.abc import Iterator
from functools import partial
from operator import ne

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stormledger.functions import sql
from stormledger.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    join_document_attributes,
    unique_column_name,
    with_updated_text,
)
from stormledger.llm.ragged import lengths_to_offsets, lengths_to_parent_indices
from stormledger.llm.tasks import map_stream, map_texts
from stormledger.llm.words import (
    VERBATIM_BYTE_TABLE,
    replace_word_spans,
    hash_ngrams,
    merge_spans,
    find_word_offsets,
    hash_words,
)
from stormledger.operators.joins import lookup_join
from stormledger.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)

MIN_WORDS = 50
ANCHOR_WORDS = 12

# An anchor's hash and word index, the first and last window that selected it, and the byte range of all windows containing it.
_ANCHOR_SCHEMA = "anchor bigint, word int, first_window int, last_window int, from_byte int, to_byte int"
# Parallel arrays of a seed run's matches and unmatched windows, each with the hash of its first window.
_EXTENDED_MATCH_SCHEMA = """
    doc_rank bigint, text_hash bigint,
    start array<int>, end array<int>, window array<binary>, matched array<boolean>
"""
# Each seed run joins to one page of its source, to avoid copying a long source for every document that matches it.
_SOURCE_PAGE_KEY = ("source_rank", "source_hash", "page")
_PAGE_BYTES = 32 << 10


def deduplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove duplicate passages from ``text``, preserving all rows.

    Adds or replaces the columns ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (word
    offsets, end exclusive). ``anchor_words`` affects only performance: longer anchors are more
    numerous, and shorter ones produce more spurious matches.
    """
    if min_words < 1 or anchor_words < 1:
        raise ValueError("windows and anchors need at least one word")
    texts = docs.select("doc_id", "text")
    reach = min_words - min(anchor_words, min_words)
    seed_runs = _join_run_excerpts(
        _materialize_seed_runs(texts, min_words, reach), texts
    )
    extended = map_stream(
        seed_runs,
        partial(_extend_matches, min_words=min_words, reach=reach),
        _EXTENDED_MATCH_SCHEMA,
    ).select(
        *DOCUMENT_KEY_COLUMNS,
        F.inline(F.arrays_zip("start", "end", "window", "matched")),
    )

    duplicate_spans = (
        lookup_join(extended, _find_shared_keys(extended, "window"), ["window"])
        .where("matched OR doc_rank > first_rank")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_list(F.array("start", "end")).alias("spans"))
    )

    result_col = unique_column_name(docs, "repeats")
    result = F.col(result_col)
    result_type = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start int, end int>>"
    removal_expr = map_texts(
        partial(_remove_spans_batch, min_words=min_words),
        result_type,
        "text",
        result["spans"],
    )
    deduplicated = with_updated_text(
        join_document_attributes(docs, duplicate_spans, result_col, "left").withColumn(
            result_col, removal_expr
        ),
        result["text"],
    )
    return deduplicated.withColumns(
        {field: result[field] for field in ("n_words", "n_removed", "removed_spans")}
    ).drop(result_col)


def _materialize_seed_runs(texts: DataFrame, min_words: int, reach: int) -> DataFrame:
    """Write the output of ``_group_seed_runs`` to scratch space, then delete the much larger anchor tables."""
    spark = texts.sparkSession
    path = f"{create_scratch_folder(spark, 'stretches')}/rows"
    with short_lived_scratch(spark):
        _group_seed_runs(_find_seeds(texts, min_words, reach)).write.parquet(path)
    return spark.read.parquet(path)


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur with more than one ``doc_rank``, with the minimum rank as ``first_rank``."""
    ranks = df.groupBy(key).agg(
        F.min("doc_rank").alias("first_rank"), F.max("doc_rank").alias("last_rank")
    )
    return ranks.where("first_rank < last_rank").drop("last_rank")


def _find_seeds(texts: DataFrame, min_words: int, reach: int) -> DataFrame:
    """Find anchors shared by multiple documents and pair each later occurrence with the first, its ``source``."""
    winnowed = map_texts(
        partial(_winnow, min_words=min_words, reach=reach),
        f"array<struct<{_ANCHOR_SCHEMA}>>",
        "text",
    )
    anchors = texts.select(*document_key(), winnowed.alias("anchors")).select(
        *DOCUMENT_KEY_COLUMNS, F.inline("anchors")
    )
    anchors = materialize(anchors, "anchors")
    shared_anchors = lookup_join(
        anchors, _find_shared_keys(anchors, "anchor"), ["anchor"], "left_semi"
    )
    shared_anchors = materialize(shared_anchors.distinct(), "shared-anchors")

    occurrence = F.struct(*DOCUMENT_KEY_COLUMNS, "word", "from_byte", "to_byte")
    sources = shared_anchors.groupBy("anchor").agg(F.min(occurrence).alias("source"))
    return lookup_join(shared_anchors, sources, ["anchor"], "inner").where(
        occurrence != F.col("source")
    )


def _group_seed_runs(seeds: DataFrame) -> DataFrame:
    """Group each document's seeds into contiguous runs with the same source page and alignment offset."""
    aligned = seeds.withColumns(
        {
            "source_rank": F.col("source.doc_rank"),
            "source_hash": F.col("source.text_hash"),
            "page": F.expr(f"source.from_byte DIV {_PAGE_BYTES}"),
            "shift": F.col("source.word") - F.col("word"),
        }
    )
    window_spec = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("word")
    diagonal = F.struct(*_SOURCE_PAGE_KEY, "shift")
    same_diagonal = F.lag(diagonal).over(window_spec) == diagonal
    is_contiguous = F.lag("last_window").over(window_spec) + 1 == F.col("first_window")
    return (
        aligned.withColumn("opens", ~(same_diagonal & is_contiguous))
        .withColumn("number", F.count_if("opens").over(window_spec))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "number", *_SOURCE_PAGE_KEY, "shift")
        .agg(
            F.sort_array(F.collect_list("word")).alias("seeds"),
            *sql(
                "min(first_window) AS first_window", "max(last_window) AS last_window"
            ),
            *sql("min(from_byte) AS from_byte", "max(to_byte) AS to_byte"),
            *sql(
                "min(source.from_byte) AS source_from",
                "max(source.to_byte) AS source_to",
            ),
        )
        .drop("number")
    )


def _join_run_excerpts(stretches: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each seed run to the excerpts from its document and its source.

    The document excerpt is joined first so that row sizes reflect processing cost and skewed sources are split accordingly.
    """
    run_excerpts = (
        _fetch_excerpts(stretches, texts)
        .withColumnRenamed("excerpt", "own")
        .drop("from_byte", "to_byte")
    )
    source_ranges = stretches.groupBy(*_SOURCE_PAGE_KEY).agg(
        F.min("source_from"), F.max("source_to")
    )
    pages = _fetch_excerpts(
        source_ranges.toDF(*DOCUMENT_KEY_COLUMNS, "page", "from_byte", "to_byte"), texts
    )
    return lookup_join(
        run_excerpts,
        pages.withColumnsRenamed(dict(zip(DOCUMENT_KEY_COLUMNS, _SOURCE_PAGE_KEY))),
        _SOURCE_PAGE_KEY,
        "inner",
    ).selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "doc_rank > source_rank AS is_later",
        *("shift", "seeds", "first_window", "last_window", "own"),
        "substring(excerpt, source_from - from_byte + 1, source_to - source_from) AS source",
    )


def _fetch_excerpts(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Add an ``excerpt`` column holding the requested document's bytes from ``from_byte`` to ``to_byte``."""
    request = F.struct(
        *(name for name in requests.columns if name not in DOCUMENT_KEY_COLUMNS)
    )
    requests_by_doc = requests.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list(request).alias("requests")
    )
    unique_docs = (
        join_document_attributes(texts, requests_by_doc, "facts")
        .select("facts.*", "text")
        .dropDuplicates(list(DOCUMENT_KEY_COLUMNS))
    )

    def extract_excerpts(text: Column) -> Column:
        def add_excerpt(byte_range: Column) -> Column:
            length = byte_range.to_byte - byte_range.from_byte
            return byte_range.withField(
                "excerpt", F.substring(text, byte_range.from_byte + 1, length)
            )

        return F.transform("requests", add_excerpt)

    # Bind the text as a lambda argument so it is cast to binary once rather than once per request.
    return unique_docs.select(
        *DOCUMENT_KEY_COLUMNS,
        F.inline(
            F.transform(F.array(F.col("text").cast("binary")), extract_excerpts)[0]
        ),
    )


def _winnow(texts: list[bytes], min_words: int, reach: int) -> pa.Array:
    """Select each text's anchors. An anchor starts at most ``reach`` words into any window that selects it."""
    joined = b" ".join(texts)
    text_byte_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    starts, ends = find_word_offsets(joined, VERBATIM_BYTE_TABLE)
    text_word_offsets = np.searchsorted(starts, text_byte_offsets)
    word_to_text = lengths_to_parent_indices(np.diff(text_word_offsets))

    word_hashes = hash_words(joined.split())
    window_hashes = hash_ngrams(word_hashes, min_words)
    window_starts = np.flatnonzero(
        word_to_text[: len(window_hashes)] == word_to_text[min_words - 1 :]
    )
    window_anchors = _sliding_argmin(
        hash_ngrams(word_hashes, min_words - reach), reach + 1
    )[window_starts]
    # Skip windows repeated within a text to avoid one anchor per repetition. ``_remove_duplicate_spans`` recovers them.
    is_first = ~pd.Index(
        window_hashes[window_starts] + word_to_text[window_starts].astype(np.uint64)
    ).duplicated()
    anchor_starts = pd.unique(window_anchors[is_first])

    text_indices = word_to_text[anchor_starts]
    first_word = text_word_offsets[text_indices]
    end_word = text_word_offsets[text_indices + 1]
    fields = {
        "anchor": hash_ngrams(word_hashes, min_words - reach)[anchor_starts].view(
            np.int64
        ),
        "word": anchor_starts - first_word,
        "first_window": window_starts[np.searchsorted(window_anchors, anchor_starts)]
        - first_word,
        "last_window": window_starts[
            np.searchsorted(window_anchors, anchor_starts, "right") - 1
        ]
        - first_word,
        "from_byte": starts[np.maximum(anchor_starts - reach, first_word)]
        - text_byte_offsets[text_indices],
        "to_byte": ends[np.minimum(anchor_starts + min_words, end_word) - 1]
        - text_byte_offsets[text_indices],
    }
    anchors = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.LargeListArray.from_arrays(
        np.searchsorted(anchor_starts, text_word_offsets), anchors
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` values, computed by window doubling."""
    indices, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width = current_width + step
    return indices


def _extend_matches(
    stretches: Iterator[tuple], min_words: int, reach: int
) -> Iterator[tuple]:
    """Yield each seed run's matches of at least ``min_words`` words with an earlier source, plus its unmatched windows."""
    for (
        *doc_key,
        is_later,
        shift,
        seeds,
        first_window,
        last_window,
        target,
        source,
    ) in stretches:
        target, source = target.split(), source.split()
        # Start positions of both excerpts, as word offsets in the target document.
        target_start, source_start = max(seeds[0] - reach, 0), max(
            seeds[0] - reach, -shift
        )
        overlap_start = max(target_start, source_start)
        mismatches = np.fromiter(
            map(
                ne,
                target[overlap_start - target_start :],
                source[overlap_start - source_start :],
            ),
            bool,
        )
        boundaries = overlap_start + np.concatenate(
            [[-1], np.flatnonzero(mismatches), [len(mismatches)]]
        )

        matches = {}
        unmatched = np.ones(last_window + 1 - first_window, bool)
        for boundary_index in set(np.searchsorted(boundaries, seeds).tolist()):
            start = int(boundaries[boundary_index - 1]) + 1
            end = int(boundaries[boundary_index])
            if end - start >= min_words:
                unmatched[
                    max(start - first_window, 0) : max(
                        end - min_words + 1 - first_window, 0
                    )
                ] = False
                if is_later:
                    matches[start] = end

        unmatched_starts = first_window + np.flatnonzero(unmatched)
        starts, ends = [*matches, *unmatched_starts.tolist()], [
            *matches.values(),
            *(unmatched_starts + min_words).tolist(),
        ]
        window_hashes = [
            xxh3_128_digest(
                b" ".join(target[pos - target_start : pos - target_start + min_words])
            )
            for pos in starts
        ]
        yield *doc_key, starts, ends, window_hashes, [True] * len(matches) + [
            False
        ] * len(unmatched_starts)


def _remove_spans_batch(
    texts: list[bytes], repeats: list[list | None], min_words: int
) -> list[tuple]:
    return [
        _remove_duplicate_spans(text, spans, min_words)
        for text, spans in zip(texts, repeats)
    ]


def _remove_duplicate_spans(text: bytes, repeats: list | None, min_words: int) -> tuple:
    """Remove the duplicate spans in ``repeats`` and all other occurrences of their windows in the text."""
    words = text.split()
    if not repeats:
        return None, len(words), 0, []
    window_hashes = hash_ngrams(hash_words(words), min_words)
    is_duplicate = np.isin(
        window_hashes,
        np.concatenate(
            [window_hashes[start : end - min_words + 1] for start, end in repeats]
        ),
    )
    boundaries = np.flatnonzero(
        np.diff(is_duplicate, prepend=False, append=False)
    ).tolist()
    spans = merge_spans(
        (start, stop + min_words - 1)
        for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    deduplicated_text = replace_word_spans(text, spans, VERBATIM_BYTE_TABLE).decode(
        errors="replace"
    )
    return (
        deduplicated_text,
        len(words),
        sum(end - start for start, end in spans),
        spans,
    )
