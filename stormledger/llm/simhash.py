"""Near-duplicate document detection using SimHash with pigeonring filtering.

Each 64-bit fingerprint is split into a ring of d + 1 segments. If two fingerprints differ in at most d bits,
some segment starts a chain in which the first n segments differ in at most n * d / (d + 1) bits, for every n
(Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018). The first segments of
that chain form the blocking keys, the later segments prune the candidate pairs, and only the remaining
pairs get the full Hamming distance check.

Fingerprints are deduplicated first, hot keys are compared in tiles, and each task emits a spanning forest
of its matches, so a near-duplicate group never expands into one row per pair.

A null text or one with no words has fingerprint zero and is matched like any other. Null ids sort last, so a
group's id is null only if all its members' ids are. Different texts with the same id are separate documents.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stormledger.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    join_document_attributes,
    unique_column_name,
)
from stormledger.llm.ragged import (
    chunk_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from stormledger.llm.tasks import map_texts
from stormledger.operators.components import connected_components
from stormledger.operators.joins import force_shuffle_join, lookup_join
from stormledger.operators.series import repartition_for_compute
from stormledger.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# A hot key's fingerprints are hashed into shards of roughly this size. Each tile compares two shards.
TILE_FINGERPRINTS = 4096

# At distance 4, a chain length of 3 gives 25 keys of about 26 bits, versus 5 keys of 13 bits for length 1.
_KEY_CHAIN_LENGTH = 3
_PAIR_BATCH_SIZE = 1 << 19


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (as a bigint) and ``component_id``, the minimum id in its group."""
    members = _members(docs, shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members, force_shuffle_join(component_ids), ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the minimum id in each group, unchanged. Ties are broken by text hash, then row hash."""
    members = _members(docs, shingle_words, max_distance)
    canonical_keys = (
        members.groupBy("group")
        .agg(F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first"))
        .select("first.*")
    )

    canonical_col = unique_column_name(docs, "first")
    tiebreak_col = unique_column_name(docs, "tiebreak")
    candidates = join_document_attributes(
        docs, canonical_keys, canonical_col
    ).withColumn(tiebreak_col, F.xxhash64(F.to_json(F.struct("*"))))
    # Partition by the join keys to avoid shuffling the texts a second time.
    dedup_window = Window.partitionBy(
        *(F.col(canonical_col)[key] for key in DOCUMENT_KEY_COLUMNS)
    ).orderBy(tiebreak_col)
    ranked = candidates.withColumn(tiebreak_col, F.row_number().over(dedup_window))
    return ranked.filter(F.col(tiebreak_col) == 1).drop(canonical_col, tiebreak_col)


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed 64-bit integer. A bit is set if it is set in over half the shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Fewer than ``shingle_words`` words form one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_fingerprints: int = TILE_FINGERPRINTS,
) -> DataFrame:
    """Return edges (``a``, ``b``) giving distinct fingerprints the same connectivity as all pairs within ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    blocking_keys = build_blocking_keys(max_distance)
    masked = F.array(
        *(
            F.col("fingerprint").bitwiseAND(_to_signed_int64(mask))
            for _, mask in blocking_keys
        )
    )
    keyed = fingerprints.select(
        "fingerprint", F.posexplode(masked).alias("key", "bits")
    )
    shared_keys = (
        keyed.groupBy("key", "bits")
        .count()
        .filter("count > 1")
        .select(
            "key", "bits", F.ceil(F.col("count") / tile_fingerprints).alias("shares")
        )
    )
    # Force a shuffle join: Spark's size estimate ignores the explode, so it would broadcast millions of rows.
    sharded = lookup_join(
        force_shuffle_join(keyed), shared_keys, ["key", "bits"], "inner"
    ).select(
        "key",
        "bits",
        "fingerprint",
        F.pmod(F.xxhash64("fingerprint"), F.col("shares")).alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("other"),
    )
    tile_keys = ["key", "bits", "low", "high"]
    tiles = (
        repartition_for_compute(
            sharded.withColumns(
                {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
            ),
            *tile_keys
        )
        .groupBy(*tile_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("own", "fingerprint")))[
                "fingerprint"
            ].alias("members"),
            F.count_if(F.col("own") == F.col("low")).alias("n_low"),
        )
        .select("key", "members", "n_low")
    )
    find_edges = partial(
        _compare_tiles,
        heads=np.array([head for head, _ in blocking_keys]),
        max_distance=max_distance,
    )
    return tiles.mapInArrow(find_edges, "a bigint, b bigint").distinct()


def build_blocking_keys(max_distance: int) -> list[tuple[int, int]]:
    """Return (head segment index, bitmask) pairs. Fingerprints within ``max_distance`` match under at least one mask.

    The chain thresholds allow no differing bits in the first segment and one more per subsequent segment. Splitting
    each of the next n segments in two therefore leaves at least n equal halves, and each valid combination gets a mask.
    """
    segments = _segment_bit_ranges(max_distance)
    chain_length = min(_KEY_CHAIN_LENGTH, len(segments))
    keys = []
    for head, head_segment in enumerate(segments):
        next_segments = (
            segments[(head + offset) % len(segments)]
            for offset in range(1, chain_length)
        )
        half_masks = [
            _build_bitmask(bits[parity::2])
            for bits in next_segments
            for parity in (0, 1)
        ]
        for equal_halves in combinations(range(len(half_masks)), chain_length - 1):
            if all(half // 2 <= i for i, half in enumerate(equal_halves)):
                keys.append(
                    (
                        head,
                        _build_bitmask(head_segment)
                        + sum(half_masks[half] for half in equal_halves),
                    )
                )
    return keys


def _members(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's id, document key, fingerprint and ``group``, a fingerprint labeling its connected component."""
    simhash = map_texts(
        lambda texts: [compute_simhash(text, shingle_words) for text in texts],
        "bigint",
        "text",
    )
    fingerprints = materialize(
        docs.select("doc_id", *document_key(), simhash.alias("fingerprint")),
        "fingerprints",
    )
    edges = find_spanning_edges(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = lookup_join(fingerprints, components, ["fingerprint"]).withColumn(
        "group", F.coalesce("component", "fingerprint")
    )
    return materialize(members.drop("component"), "near-duplicates")


def _segment_bit_ranges(max_distance: int) -> list[range]:
    n_segments = max_distance + 1
    return [
        range(start, end)
        for start, end in pairwise(64 * i // n_segments for i in range(n_segments + 1))
    ]


def _build_bitmask(bits: range) -> int:
    return sum(1 << bit for bit in bits)


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], heads: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's low shard with its high shard (or itself, if there is only one) and yield spanning edges."""
    segment_masks = np.array(
        [_build_bitmask(bits) for bits in _segment_bit_ranges(max_distance)], np.uint64
    )
    # chain_masks[n][head] covers the n + 1 segments starting at ``head``; the last row covers all 64 bits.
    chain_masks = np.cumsum(
        [np.roll(segment_masks, -shift) for shift in range(len(segment_masks))], axis=0
    )

    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        n_low = batch["n_low"].to_numpy()
        tile_indices = lengths_to_parent_indices(sizes)
        offsets = lengths_to_offsets(sizes)
        indices = np.arange(len(fingerprints))
        head = heads[batch["key"].to_numpy()][tile_indices]
        high_start = (offsets[:-1] + n_low)[tile_indices]
        tile_end = offsets[1:][tile_indices]
        candidate_start = np.where(high_start == tile_end, indices + 1, high_start)
        n_candidates = np.where(indices < high_start, tile_end - candidate_start, 0)

        roots = indices.copy()
        for chunk in chunk_slices(n_candidates, _PAIR_BATCH_SIZE):
            a = np.repeat(indices[chunk], n_candidates[chunk])
            b = concat_ranges(candidate_start[chunk], n_candidates[chunk])
            disconnected = roots[a] != roots[b]
            a, b = a[disconnected], b[disconnected]
            for chain_length in range(2, len(segment_masks) + 1):
                distances = np.bitwise_count(
                    (fingerprints[a] ^ fingerprints[b]).view(np.uint64)
                    & chain_masks[chain_length - 1][head[a]]
                )
                within_threshold = distances <= chain_length * max_distance // len(
                    segment_masks
                )
                a, b = a[within_threshold], b[within_threshold]
            roots = _union_components(roots, a, b)
        has_parent = roots != indices
        a = fingerprints[has_parent]
        b = fingerprints[roots[has_parent]]
        yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each (``a``, ``b``) pair under the smaller root."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
