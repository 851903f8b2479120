"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import json
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stormledger.llm import pieces
from stormledger.llm.bpe import (
    WORD_VOCABULARY,
    Codec,
    MergeTable,
    decode_documents,
    encode_documents,
)
from stormledger.llm.pieces import TOKEN_ID_DTYPE, unpack_ids, resolve_tokenizer_path
from stormledger.llm.token_files import BYTE_VOCABULARY, library_encoder
from tests.comparing import assert_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, create_df, edge_case_documents, text

VOCABULARIES = [WORD_VOCABULARY, BYTE_VOCABULARY]
FRAGMENTS = st.sampled_from(
    [
        *"  \n.,",
        "\u00a0",
        "'s",
        "'",
        "a",
        "Σ",
        "\u0301",
        "<",
        "<|endoftext|>",
        "1",
        "the",
    ]
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


@cache
def codec(name: str) -> Codec:
    return Codec(resolve_tokenizer_path(name).read_text(encoding="utf-8"))


@cache
def cached_library(name: str):
    return library_encoder(resolve_tokenizer_path(name).read_text(encoding="utf-8"))


def reference_tokenize(name: str, content: str | None) -> tuple[bytes, int, str]:
    ids = library(name).encode(content or "", add_special_tokens=False).ids
    return (
        np.array(ids, TOKEN_ID_DTYPE).tobytes(),
        len(ids),
        library(name).decode(ids, skip_special_tokens=False),
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    rows = [
        *edge_case_documents(),
        (50, text(3, 3000).replace(" ", "")),
        (51, "a" * 100_001),
    ]
    encoded_df = encode_documents(create_df(spark, rows), name, decode=True).drop(
        "text"
    )
    assert_rows(
        encoded_df,
        [(doc_id, *reference_tokenize(name, content)) for doc_id, content in rows],
    )


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_on_arbitrary_text(name, contents):
    expected_ids, _, expected_decoded = map(
        list, zip(*(reference_tokenize(name, content) for content in contents))
    )
    utf8_texts = [content.encode() for content in contents]
    assert (
        codec(name).encode(utf8_texts)
        == cached_library(name)(utf8_texts)
        == expected_ids
    )
    assert codec(name).decode(expected_ids) == expected_decoded


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_BYTES", 1000)
    for seed in range(3):
        content = text(seed, 200)
        assert codec(WORD_VOCABULARY).encode([content.encode()]) == [
            reference_tokenize(WORD_VOCABULARY, content)[0]
        ]


def test_newly_formed_higher_priority_pair_merges_first():
    a, b, ab, aba = range(4)
    ids, offsets = MergeTable(np.array([[ab, a, aba], [a, b, ab]])).merge(
        np.array([a, b, a, b, a]), np.array([4, 1])
    )
    assert (ids.tolist(), offsets.tolist()) == ([aba, b, a], [0, 2, 3])


def test_decode_documents_skips_unknown_ids_and_treats_null_as_empty(spark):
    ids = [320, 2**32 - 1, 49407]
    tokens_df = create_df(
        spark, [(np.array(ids, TOKEN_ID_DTYPE).tobytes(),), (None,)], "token_ids binary"
    )
    decoded_df = decode_documents(tokens_df).select(
        "decoded", unpack_ids("token_ids").cast("string")
    )
    assert_rows(
        decoded_df,
        [
            (library(WORD_VOCABULARY).decode(ids, skip_special_tokens=False), str(ids)),
            ("", "[]"),
        ],
    )


def test_encode_overwrites_conflicting_columns_and_preserves_others(spark):
    docs_df = create_df(
        spark,
        [(1, "a b", "old", "mine")],
        f"{DOCUMENT_SCHEMA}, n_tokens string, encoded string",
    )
    assert_rows(encode_documents(docs_df).drop("token_ids"), [(1, "a b", 2, "mine")])
    assert encode_documents(docs_df.limit(0)).count() == 0


def test_rejects_tokenizer_with_dropout(spark, tmp_path):
    spec = json.loads(
        resolve_tokenizer_path(WORD_VOCABULARY).read_text(encoding="utf-8")
    )
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        encode_documents(create_df(spark, []), str(tmp_path / "dropout.json"))


def test_text_is_not_presplit_when_pretokens_can_span_newlines():
    spec = json.loads(
        resolve_tokenizer_path(BYTE_VOCABULARY).read_text(encoding="utf-8")
    )
    split_pretokenizer = {
        "type": "Split",
        "pattern": {"Regex": r"\s+|\S+"},
        "behavior": "Isolated",
        "invert": False,
    }
    spec["pre_tokenizer"] = {
        "type": "Sequence",
        "pretokenizers": [
            split_pretokenizer,
            spec["pre_tokenizer"] | {"use_regex": False},
        ],
    }
    tokenizer_json = json.dumps(spec)
    content = "one\n\ntwo, three"
    (ids,) = Codec(tokenizer_json).encode([content.encode()])
    assert (
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        == Tokenizer.from_str(tokenizer_json).encode(content).ids
    )
