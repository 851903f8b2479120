"""Read and write a corpus as compressed files of token ids, sorted by document id.

A folder contains one file per task and a Parquet manifest of their segments. Each segment is self-describing
and contains whole documents. All numbers are little-endian:

    header   ``SLT1``; the symbol, block and document counts; the index size in bytes
    index    zlib-compressed and checksummed: the frequency table, each block's checkpoint, length and CRC-32,
             and each document's id and length
    blocks   the interleaved ``rans`` streams

Null text is treated as empty, so it produces only the end-of-document token. Null ids sort last, ties are broken
by a hash of the text, and rows are not deduplicated. A long document extends its segment rather than being split.
Empty input produces an empty manifest. Only the ``doc_id`` and ``text`` columns are read.
"""

import json
import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormledger.llm import rans
from stormledger.llm.pieces import (
    TOKEN_ID_DTYPE,
    PieceCache,
    has_plain_added_tokens,
    pack_ids,
    resolve_tokenizer_path,
)
from stormledger.llm.ragged import lengths_to_offsets
from stormledger.llm.storage import (
    MANIFEST,
    create_file,
    resolve_folder_uri,
    unique_file_name,
    open_file,
    read_range,
)
from stormledger.llm.tasks import (
    CHUNK_BYTES,
    batch_by_size,
    map_stream,
    broadcast_with_worker_cache,
)
from stormledger.sources.scratch import materialize

BYTE_VOCABULARY = "byte_bpe_50k.json"
SEGMENT_TOKENS = 1 << 21

_MAGIC = b"SLT1"
_HEADER_FORMAT = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SYMBOL_DTYPE = np.dtype([("id", "<u4"), ("frequency", "<u4")])
_BLOCK_DTYPE = np.dtype(
    [("checkpoint", "<u8", rans.LANES), ("words", "<u4"), ("crc32", "<u4")]
)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("tokens", "<u4")])
_PIECES_PER_CALL = 256


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    eos_token_id: int,
    tokenizer_file: str = BYTE_VOCABULARY,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Tokenise the documents, append ``eos_token_id`` to each, and write them to a folder with no existing manifest.

    The texts are range-partitioned by id in a single shuffle and tokenised once. The manifest is written last.
    """
    spark = docs_df.sparkSession
    uri = resolve_folder_uri(spark, folder)
    get_encoder = broadcast_with_worker_cache(
        spark,
        resolve_tokenizer_path(tokenizer_file).read_text(encoding="utf-8"),
        library_encoder,
    )
    eos_bytes = np.array(eos_token_id, TOKEN_ID_DTYPE).tobytes()

    def tokenise_rows(rows: Iterator[tuple]) -> Iterator[tuple[int | None, bytes]]:
        for chunk in batch_by_size(
            rows, lambda row: len(row[1]) + _DOCUMENT_DTYPE.itemsize, 4 * CHUNK_BYTES
        ):
            doc_ids, texts = zip(*chunk)
            yield from zip(doc_ids, (ids + eos_bytes for ids in get_encoder()(texts)))

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        segments = batch_by_size(
            tokenise_rows(rows),
            lambda doc: len(doc[1]),
            segment_tokens * TOKEN_ID_DTYPE.itemsize,
        )
        if not (documents := next(segments, None)):
            return
        file_name = unique_file_name("tokens")
        tokens_written = 0
        with create_file(f"{uri}/{file_name}") as file:
            while documents:
                offset, n_tokens = (
                    file.tell(),
                    sum(len(ids) for _, ids in documents) // TOKEN_ID_DTYPE.itemsize,
                )
                file.write(pack_segment(documents))
                yield TaskContext.get().partitionId(), file_name, offset, tokens_written, n_tokens, len(
                    documents
                )
                tokens_written, documents = tokens_written + n_tokens, next(
                    segments, None
                )

    sorted_df = (
        docs_df.select(
            F.col("doc_id").cast("bigint"),
            F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        )
        .withColumn("text_hash", F.xxhash64("text"))
        .orderBy(F.asc_nulls_last("doc_id"), "text_hash")
        .drop("text_hash")
    )
    schema = "part int, file string, offset bigint, before bigint, n_tokens bigint, n_docs bigint"
    segments_df = materialize(
        map_stream(sorted_df, write_partition, schema), "token-segments"
    )

    # This window is unpartitioned, but it only processes one row per file.
    preceding_files_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_starts_df = (
        segments_df.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .select(
            "part",
            F.coalesce(F.sum("total").over(preceding_files_window), F.lit(0)).alias(
                "file_start"
            ),
        )
    )
    start_col = (F.col("file_start") + F.col("before")).alias("start")
    manifest_df = segments_df.join(file_starts_df, "part").select(
        "file", "offset", start_col, "n_tokens", "n_docs"
    )
    manifest_df.write.parquet(f"{folder}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed ``token_ids``.

    Only documents whose token offset is in ``[start, stop)`` are returned, and only their blocks are read.
    A checksum mismatch in a block or index raises an error.
    """
    uri = resolve_folder_uri(spark, folder)

    def read_segments(segments: Iterator[tuple]) -> Iterator[tuple]:
        for file_name, offset, segment_start in segments:
            with open_file(f"{uri}/{file_name}") as file:
                for doc_id, doc_offset, ids in read_segment(
                    file, offset, start - segment_start, stop - segment_start
                ):
                    yield doc_id, segment_start + doc_offset, len(
                        ids
                    ) // TOKEN_ID_DTYPE.itemsize, ids

    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}")
    overlapping_df = manifest_df.filter(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    # Manifest rows are tiny but expensive to process, so set the partition count to stop AQE from coalescing them.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = overlapping_df.select(
        "file", "offset", "start"
    ).repartitionByRange(n_partitions, "start")
    return map_stream(
        partitioned_df,
        read_segments,
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )


def pack_segment(documents: list[tuple[int | None, bytes]]) -> bytes:
    """Serialise (document id, packed token ids) pairs into one segment. Each document needs at least one token."""
    ids = np.frombuffer(b"".join(packed for _, packed in documents), TOKEN_ID_DTYPE)
    counts = np.bincount(ids)
    table = np.empty(np.count_nonzero(counts), _SYMBOL_DTYPE)
    table["id"] = np.flatnonzero(counts)
    table["frequency"] = rans.scale_frequencies(counts[table["id"]])

    id_to_symbol = (np.cumsum(counts > 0) - 1).astype(np.uint32)
    encoded = rans.encode(id_to_symbol[ids], table["frequency"])
    blocks = np.empty(len(encoded.checkpoints), _BLOCK_DTYPE)
    blocks["checkpoint"], blocks["words"], blocks["crc32"] = (
        encoded.checkpoints,
        encoded.word_counts,
        _compute_block_checksums(ids),
    )

    entries = [
        (doc_id or 0, doc_id is not None, len(packed) // TOKEN_ID_DTYPE.itemsize)
        for doc_id, packed in documents
    ]
    index = zlib.compress(
        table.tobytes()
        + blocks.tobytes()
        + np.array(entries, _DOCUMENT_DTYPE).tobytes()
    )
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(table), len(blocks), len(documents), len(index)
    )
    return header + index + encoded.words.astype("<u4").tobytes()


def read_segment(
    file: pa.NativeFile, offset: int, start: int, stop: int
) -> list[tuple[int | None, int, bytes]]:
    """Return the id, token offset and packed token ids of each document starting in ``[start, stop)`` of a segment."""
    table, blocks, documents, streams_offset = _read_index(file, offset)
    doc_offsets = lengths_to_offsets(documents["tokens"])
    doc_start, doc_stop = np.searchsorted(doc_offsets[:-1], [start, stop])
    if doc_start >= doc_stop:
        return []
    block_start = doc_offsets[doc_start] // rans.BLOCK_SYMBOLS
    block_stop = -(-doc_offsets[doc_stop] // rans.BLOCK_SYMBOLS)
    selected_blocks = blocks[block_start:block_stop]
    skipped_tokens = block_start * rans.BLOCK_SYMBOLS

    byte_start, byte_stop = (
        4 * lengths_to_offsets(blocks["words"])[[block_start, block_stop]]
    ).tolist()
    words = np.frombuffer(
        read_range(file, streams_offset + byte_start, byte_stop - byte_start), "<u4"
    )
    n_tokens = min(block_stop * rans.BLOCK_SYMBOLS, doc_offsets[-1]) - skipped_tokens
    symbols = rans.decode(
        rans.EncodedBlocks(
            selected_blocks["checkpoint"], selected_blocks["words"], words
        ),
        table["frequency"],
        n_tokens,
    )
    ids = table["id"].copy()[symbols]
    if _compute_block_checksums(ids) != selected_blocks["crc32"].tolist():
        raise ValueError(f"a block of the segment at byte {offset} fails its checksum")

    doc_ids = [
        doc_id if has_id else None
        for doc_id, has_id, _ in documents[doc_start:doc_stop].tolist()
    ]
    return list(
        zip(
            doc_ids,
            doc_offsets[doc_start:doc_stop].tolist(),
            pack_ids(ids, doc_offsets[doc_start : doc_stop + 1] - skipped_tokens),
        )
    )


def _read_index(
    file: pa.NativeFile, offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return a segment's frequency table, block entries, document entries and the byte offset of its streams."""
    magic, *counts, index_bytes = struct.unpack(
        _HEADER_FORMAT, read_range(file, offset, _HEADER_BYTES)
    )
    if magic != _MAGIC:
        raise ValueError(f"no segment of token ids starts at byte {offset}")
    index = zlib.decompress(read_range(file, offset + _HEADER_BYTES, index_bytes))
    dtypes = (_SYMBOL_DTYPE, _BLOCK_DTYPE, _DOCUMENT_DTYPE)
    starts = lengths_to_offsets(
        [dtype.itemsize * count for dtype, count in zip(dtypes, counts)]
    )
    sections = (
        np.frombuffer(index, dtype, count, start)
        for dtype, count, start in zip(dtypes, counts, starts)
    )
    return *sections, offset + _HEADER_BYTES + index_bytes


def _compute_block_checksums(ids: np.ndarray) -> list[int]:
    return [
        zlib.crc32(ids[start : start + rans.BLOCK_SYMBOLS])
        for start in range(0, len(ids), rans.BLOCK_SYMBOLS)
    ]


def library_encoder(definition: str) -> Callable[[list[bytes]], list[bytes]]:
    """Build a function that encodes texts as packed token ids, matching the output of the tokenizers library.

    Plain byte-level tokenizers encode each distinct word once and cache the result. Others encode whole texts.
    """
    tokenizer = Tokenizer.from_str(definition)
    spec = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        """Encode in batches of one, which skips offset tracking without using other tasks' cores."""
        return [
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]

    def encode_and_pack(texts: list[str]) -> list[bytes]:
        return [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in encode(texts)]

    if not _is_plain_byte_level(spec):
        return lambda texts: encode_and_pack(
            [text.decode(errors="replace") for text in texts]
        )

    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    sizes_by_id = {
        token_id: len(token) for token, token_id in spec["model"]["vocab"].items()
    }
    sizes_by_id |= {
        token_id: len(token.encode()) for token, token_id in added_tokens.items()
    }
    token_sizes = np.array(
        [sizes_by_id.get(token_id, 0) for token_id in range(max(sizes_by_id) + 1)]
    )

    def encode_concatenated(pieces: list[str]) -> list[bytes]:
        """Concatenate pieces to amortise per-call overhead, then split the token ids by byte offset."""
        chunks = [
            "".join(pieces[i : i + _PIECES_PER_CALL])
            for i in range(0, len(pieces), _PIECES_PER_CALL)
        ]
        ids = np.fromiter(chain.from_iterable(encode(chunks)), TOKEN_ID_DTYPE)
        piece_offsets = lengths_to_offsets([len(piece.encode()) for piece in pieces])
        return pack_ids(
            ids, np.searchsorted(lengths_to_offsets(token_sizes[ids]), piece_offsets)
        )

    return PieceCache(encode_concatenated, encode_and_pack, added_tokens).encode


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    splits_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    has_subword_markers = spec["model"].get("end_of_word_suffix") or spec["model"].get(
        "continuing_subword_prefix"
    )
    return (
        splits_words
        and not spec["normalizer"]
        and not has_subword_markers
        and has_plain_added_tokens(spec)
    )
