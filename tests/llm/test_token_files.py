"""Tests for the rANS entropy coder and token file round trips."""

import shutil
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stormledger.llm import rans
from stormledger.llm.bpe import WORD_VOCABULARY
from stormledger.llm.pieces import TOKEN_ID_DTYPE, resolve_tokenizer_path
from stormledger.llm.token_files import (
    BYTE_VOCABULARY,
    pack_segment,
    read_segment,
    read_token_files,
    write_token_files,
)
from tests.comparing import assert_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, create_df, edge_case_documents, text

EOS_TOKEN_ID = 2


def generate_skewed_ids(count: int, seed: int = 0) -> np.ndarray:
    return (np.random.default_rng(seed).zipf(1.3, count) % 70_000).astype(
        TOKEN_ID_DTYPE
    )


@pytest.mark.parametrize(
    "count", [1, 31, 32, 33, rans.BLOCK_SYMBOLS, rans.BLOCK_SYMBOLS + 1, 200_000]
)
def test_rans_round_trips_and_compresses_within_one_percent_of_entropy(count):
    _, symbols, counts = np.unique(
        generate_skewed_ids(count), return_inverse=True, return_counts=True
    )
    frequencies = rans.scale_frequencies(counts)
    encoded = rans.encode(symbols, frequencies)
    assert rans.decode(encoded, frequencies, count).tolist() == symbols.tolist()
    assert 32 * len(encoded.words) <= 1.01 * -(counts * np.log2(counts / count)).sum()


def test_blocks_decode_independently_and_corruption_fails_only_affected_reads():
    documents = [
        (doc_id, generate_skewed_ids(rans.BLOCK_SYMBOLS, doc_id).tobytes())
        for doc_id in range(4)
    ]
    segment = bytearray(pack_segment(documents))
    segment[-1000] ^= 1
    third_doc_start = 2 * rans.BLOCK_SYMBOLS
    assert read_segment(
        pa.BufferReader(segment), 0, third_doc_start, third_doc_start + 1
    ) == [(2, third_doc_start, documents[2][1])]
    with pytest.raises(ValueError, match="checksum"):
        read_segment(pa.BufferReader(segment), 0, 0, 10**9)
    with pytest.raises(ValueError, match="cut off"):
        read_segment(pa.BufferReader(segment[:-4]), 0, 0, 10**9)
    segment[100] ^= 1
    with pytest.raises(zlib.error):
        read_segment(pa.BufferReader(segment), 0, 0, 1)


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_edge_case_documents_round_trip_in_order_and_match_reference_tokenizer(
    spark, tmp_path, configure, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = edge_case_documents() + [(1000 - i, text(i, 40)) for i in range(60)]
    output_dir = str(tmp_path / "with space")
    write_token_files(
        create_df(spark, rows), output_dir, EOS_TOKEN_ID, name, segment_tokens=300
    )
    tokens_df = read_token_files(spark, output_dir)

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    token_ids = [
        [*tokenizer.encode(content or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for _, content in rows
    ]
    expected = [
        (doc_id, len(ids), np.array(ids, TOKEN_ID_DTYPE).tobytes())
        for (doc_id, _), ids in zip(rows, token_ids)
    ]
    assert_rows(tokens_df.drop("start"), expected)

    doc_ids, starts, lengths = zip(
        *sorted(tokens_df.drop("token_ids").collect(), key=lambda row: row.start)
    )
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == [0, *accumulate(lengths[:-1])]
    assert_rows(
        read_token_files(spark, output_dir, starts[20], starts[30]).select("start"),
        list(zip(starts[20:30])),
    )


def test_ignores_orphan_file_from_failed_task(spark, tmp_path):
    docs = create_df(
        spark,
        [(1, "a", 9, "x"), (2, "b", 9, "x")],
        f"{DOCUMENT_SCHEMA}, start int, text_hash string",
    )
    write_token_files(docs, str(tmp_path), EOS_TOKEN_ID)
    shutil.copy(next(tmp_path.glob("*.tokens")), tmp_path / "part-000000-lost.tokens")
    assert_rows(
        read_token_files(spark, str(tmp_path)).drop("token_ids"), [(1, 0, 2), (2, 2, 2)]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(create_df(spark, []), str(tmp_path), EOS_TOKEN_ID)
    assert read_token_files(spark, str(tmp_path)).count() == 0
