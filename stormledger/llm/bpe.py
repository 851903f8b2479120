"""Byte-pair encoding (BPE) and decoding, with merges vectorised across words in NumPy.

The symbols of all words are stored in one flat array. Each pass merges the lowest-ranked pair in every word,
looking up ranks by binary search over the sorted pair keys. The output matches the tokenizers library,
whose normaliser and pre-tokenizer are reused so that the same Unicode tables apply.

Null text is treated as empty and produces no token ids. Rows are encoded independently, regardless of length
or id. Output columns overwrite existing columns of the same name; all other columns pass through.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stormledger.llm.documents import unique_column_name
from stormledger.llm.pieces import (
    TOKEN_ID_DTYPE,
    PieceCache,
    has_plain_added_tokens,
    pack_ids,
    resolve_tokenizer_path,
)
from stormledger.llm.ragged import (
    find_sorted,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from stormledger.llm.tasks import map_texts, broadcast_with_worker_cache

WORD_VOCABULARY = "word_bpe_49k.json"
_NO_MERGE = np.iinfo(np.int32).max
# Covers every kind of boundary the cache splits on. If a tokenizer's words span one, texts are encoded unsplit.
_SPLIT_PROBE_TEXT = "a b, c.\nd\n\ne \nf  g\n h 1 2 . , 'i.j,k\n3\n.\n'"


def encode_documents(
    docs: DataFrame, tokenizer_file: str = WORD_VOCABULARY, decode: bool = False
) -> DataFrame:
    """Add packed ``token_ids`` and ``n_tokens`` columns, plus the round-tripped ``decoded`` text if ``decode`` is set.

    Special tokens are not inserted, but are recognised when they appear literally in the text.
    """
    get_codec = _broadcast_codec(docs, tokenizer_file)

    def encode_batch(texts: list[bytes]) -> list[tuple]:
        token_ids = get_codec().encode(texts)
        return list(
            zip(
                token_ids,
                get_codec().decode(token_ids) if decode else [None] * len(token_ids),
            )
        )

    temp_col = unique_column_name(docs, "encoded")
    token_ids = F.col(temp_col)["token_ids"]
    columns = {
        "token_ids": token_ids,
        "n_tokens": (F.length(token_ids) / TOKEN_ID_DTYPE.itemsize).cast("bigint"),
    }
    if decode:
        columns["decoded"] = F.col(temp_col)["decoded"]
    encoded_df = docs.withColumn(
        temp_col, map_texts(encode_batch, "token_ids binary, decoded string", "text")
    )
    return encoded_df.withColumns(columns).drop(temp_col)


def decode_documents(df: DataFrame, tokenizer_file: str = WORD_VOCABULARY) -> DataFrame:
    """Decode packed ``token_ids`` into a ``decoded`` column, keeping special tokens and skipping unknown ids."""
    get_codec = _broadcast_codec(df, tokenizer_file)
    return df.withColumn(
        "decoded", map_texts(lambda ids: get_codec().decode(ids), "string", "token_ids")
    )


def _broadcast_codec(df: DataFrame, tokenizer_file: str):
    tokenizer_json = resolve_tokenizer_path(tokenizer_file).read_text(encoding="utf-8")
    _validate_tokenizer_spec(json.loads(tokenizer_json))
    return broadcast_with_worker_cache(df.sparkSession, tokenizer_json, Codec)


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    if model["type"] != "BPE" or not model["vocab"].keys() >= set(ByteLevel.alphabet()):
        raise ValueError("the tokenizer must be a BPE model over the byte alphabet")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        if model.get(option):
            raise ValueError(f"the tokenizer option {option} is not supported")
    if not has_plain_added_tokens(spec):
        raise ValueError(
            "added tokens must be matched literally and hold no space, full stop or comma"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"the decoder {spec['decoder']['type']} is not supported")


class MergeTable:
    """Lookup table of BPE merges, built from ``(left, right, merged)`` token ids in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.reshape(-1, 3).astype(np.int64).T
        keys = left << 32 | right
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]

        # If no merge can create a lower-ranked pair, all occurrences of a word's best pair can merge in one pass.
        ranks = np.arange(len(keys))
        max_producer_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(max_producer_rank, self._merged, ranks)
        self._in_order = bool(
            (
                np.maximum(max_producer_rank[left], max_producer_rank[right]) < ranks
            ).all()
        )

    def merge(
        self, symbols: np.ndarray, word_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each word until none remain, and return the token ids and updated word offsets."""
        result = np.full(len(symbols), -1)
        symbols, positions, word_ids = (
            symbols.astype(np.int64),
            np.arange(len(symbols)),
            lengths_to_parent_indices(word_lengths),
        )
        ranks = self._pair_ranks(symbols, word_ids, positions)
        while len(symbols):
            word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(word_ids)),
            )
            active = min_ranks != _NO_MERGE
            result[positions[~active]] = symbols[~active]

            pair_starts = self._mergeable(
                np.flatnonzero(active & (ranks == min_ranks)), word_ids
            )
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            stale = np.zeros(len(symbols), bool)
            stale[pair_starts] = stale[pair_starts - 1] = True
            active[pair_starts + 1] = False

            remaining = np.flatnonzero(active)
            symbols = symbols[remaining]
            positions = positions[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]
            stale_indices = np.flatnonzero(stale[remaining])
            ranks[stale_indices] = self._pair_ranks(symbols, word_ids, stale_indices)
        has_token = result >= 0
        return (
            result[has_token],
            lengths_to_offsets(has_token)[lengths_to_offsets(word_lengths)],
        )

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the merge ranks of the pairs starting at the given indices."""
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        key_indices, has_merge = find_sorted(
            self._keys, symbols[indices] << 32 | symbols[next_indices]
        )
        has_merge &= (next_indices > indices) & (
            word_ids[next_indices] == word_ids[indices]
        )
        ranks = np.full(len(indices), _NO_MERGE, np.int32)
        ranks[has_merge] = self._ranks[key_indices[has_merge]]
        return ranks

    def _mergeable(self, pair_starts: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Select the candidate pairs to merge in this pass. Overlaps, as in ``aaa``, are resolved left to right."""
        if not self._in_order:
            return pair_starts[np.diff(word_ids[pair_starts], prepend=-1) != 0]
        run_starts = np.maximum.accumulate(
            np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
        )
        return pair_starts[(pair_starts - run_starts) % 2 == 0]


class Codec:
    """BPE encoder and decoder built from a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec.pop("model")
        vocabulary = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            np.array(
                [[vocabulary[token] for token in (a, b, a + b)] for a, b in pairs], int
            )
        )

        preprocessor = Tokenizer.from_str(
            json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if spec["normalizer"] else str
        )
        self._split_words = preprocessor.pre_tokenizer.pre_tokenize_str

        # Represent each added token as a one-character placeholder word that maps to its id and is never merged.
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        alphabet = _byte_alphabet()
        self._added_letters = {
            token: chr(max(alphabet) + 1 + i) for i, token in enumerate(added_tokens)
        }
        self._split_added = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, reverse=True))) or '(?!)'})"
        ).split
        chars = [chr(code) for code in range(max(alphabet) + 1)]
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    *(vocabulary.get(char + suffix, -1) for char in chars),
                    *added_tokens.values(),
                ]
            )
            for suffix in ("", model["end_of_word_suffix"] or "")
        )

        self._cache = PieceCache(self._encode_each, self._encode_each, added_tokens)
        pieces, *_ = self._cache.cut([_SPLIT_PROBE_TEXT.encode()])
        piece_words = [
            word for piece in pieces.to_pylist() for word in self._words(piece.decode())
        ]
        self._can_cut = piece_words == self._words(_SPLIT_PROBE_TEXT)

        if spec["decoder"]:
            id_to_bytes = {
                token_id: token.translate(alphabet).encode("latin-1")
                for token, token_id in vocabulary.items()
            }
        else:
            id_to_bytes = {
                token_id: token.encode() for token, token_id in vocabulary.items()
            }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self._separator = pa.scalar(b"" if spec["decoder"] else b" ", pa.large_binary())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each text as packed token ids."""
        if self._can_cut:
            return self._cache.encode(texts)
        return self._encode_each([text.decode(errors="replace") for text in texts])

    def decode(self, packed_ids: list[bytes]) -> list[str]:
        """Decode each sequence of packed token ids to text."""
        ids = np.frombuffer(b"".join(packed_ids), TOKEN_ID_DTYPE)
        offsets = lengths_to_offsets(
            [len(sequence) // TOKEN_ID_DTYPE.itemsize for sequence in packed_ids]
        )
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), self._separator
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _words(self, text: str) -> list[str]:
        words = []
        for part in self._split_added(text):
            if part in self._added_letters:
                words.append(self._added_letters[part])
            else:
                words += [
                    word for word, _ in self._split_words(self._normalize(part)) if word
                ]
        return words

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        words, text_offsets = [], [0]
        for text in texts:
            words += self._words(text)
            text_offsets.append(len(words))

        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids[code_points]
        word_ends = np.cumsum(word_lengths) - 1
        symbols[word_ends] = self._final_ids[code_points[word_ends]]
        ids, word_offsets = self._merges.merge(symbols, word_lengths)
        return pack_ids(ids, word_offsets[text_offsets])


def _byte_alphabet() -> dict[int, int]:
    """Map each code point in the byte-level alphabet to the byte it represents.

    Printable bytes map to themselves; the rest are assigned consecutive code points starting at 256.
    """
    code_points = sorted(map(ord, ByteLevel.alphabet()))
    printable = [code for code in code_points if code < 256]
    return dict(zip(code_points, printable + sorted(set(range(256)) - set(printable))))
