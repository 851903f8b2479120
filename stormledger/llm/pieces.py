"""Cache token ids to avoid re-tokenising repeated words.

Texts are split into pieces that can be tokenised independently, and the token ids of each piece are
cached. Ids are passed around packed, as the bytes of little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable, Collection, Iterable
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from stormledger.llm.ragged import lengths_to_offsets
from stormledger.llm.tasks import map_texts

TOKEN_ID_DTYPE = np.dtype("<u4")
# Cache size limit per Python worker.
CACHE_BYTES = 96 << 20

_ENTRY_OVERHEAD_BYTES = 130
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

Encoder = Callable[[list[str]], list[bytes]]


def resolve_tokenizer_path(name: str) -> Path:
    """Return the tokenizer's path, resolving a bare filename against the ``TOKENIZER_DIR`` environment variable."""
    return (
        Path(name) if os.path.dirname(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


def unpack_ids(packed_ids: Column | str) -> Column:
    """Unpack token ids into an ``array<bigint>`` column. Null becomes an empty array."""
    return map_texts(
        lambda rows: [np.frombuffer(row, TOKEN_ID_DTYPE).astype(int) for row in rows],
        "array<bigint>",
        packed_ids,
    )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Pack the token ids between each pair of consecutive offsets into bytes."""
    packed_ids = ids.astype(TOKEN_ID_DTYPE, copy=False).tobytes()
    return [
        packed_ids[start:end]
        for start, end in pairwise((offsets * TOKEN_ID_DTYPE.itemsize).tolist())
    ]


def has_plain_added_tokens(spec: dict) -> bool:
    """Return whether all added tokens are matched literally and contain no character the cache splits on."""
    options = ("lstrip", "rstrip", "single_word", "normalized")
    return not any(
        any(map(token.get, options)) or {*token["content"]} & {*" \n.,"}
        for token in spec["added_tokens"]
    )


class PieceCache:
    """Caching encoder that splits texts into pieces and encodes only the cache misses.

    Texts are split before each space or newline that precedes a word, unless an added token could start there.
    Pieces starting with that whitespace are passed to ``encode_spaced``. Texts are also split between a letter and
    a full stop or comma; those pieces, and the first piece of a text, are passed to ``encode_unspaced``.
    """

    def __init__(
        self,
        encode_spaced: Encoder,
        encode_unspaced: Encoder,
        added_tokens: Iterable[str],
    ):
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False
        self._encode_spaced = encode_spaced
        self._encode_others = encode_unspaced
        self._ids: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each text as packed token ids."""
        pieces, is_spaced, text_offsets = self.cut(texts)
        pieces = pieces.dictionary_encode()
        unspaced_indices = set(pieces.indices.filter(~is_spaced).unique().to_pylist())
        distinct_ids = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), unspaced_indices
        )
        ids = pa.array(distinct_ids, pa.large_binary()).take(pieces.indices)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(text_offsets, ids), pa.scalar(b"", ids.type)
        ).to_pylist()

    def cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into pieces.

        Returns the pieces, a mask of those starting at a whitespace split, and each text's offset into the pieces.
        """
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = lengths_to_offsets([len(text) for text in texts])
        is_space_boundary = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_space_boundary[space_indices] = self._starts_word[data[space_indices + 1]]
        # Don't split on a text's last byte: any word that follows belongs to the next text.
        is_space_boundary[text_starts - 1] = False

        is_boundary = is_space_boundary.copy()
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        return (
            pieces,
            is_space_boundary[boundaries[:-1]],
            np.searchsorted(boundaries, text_starts),
        )

    def _look_up(self, pieces: list[bytes], unspaced_indices: set[int]) -> list[bytes]:
        if self._bytes > CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._ids = dict(islice(self._ids.items(), len(self._ids) // 2))
            self._bytes = _estimate_cache_bytes(self._ids.keys(), self._ids.values())

        ids = list(map(self._ids.get, pieces))
        misses = {i for i, cached_ids in enumerate(ids) if cached_ids is None}
        for encode, indices in (
            (self._encode_spaced, misses - unspaced_indices),
            (self._encode_others, misses & unspaced_indices),
        ):
            new_pieces = [pieces[i] for i in indices]
            encoded = encode([piece.decode(errors="replace") for piece in new_pieces])
            for i, piece_ids in zip(indices, encoded):
                ids[i] = piece_ids
            self._ids.update(zip(new_pieces, encoded))
            self._bytes += _estimate_cache_bytes(new_pieces, encoded)
        return ids


def _estimate_cache_bytes(pieces: Collection[bytes], ids: Iterable[bytes]) -> int:
    return (
        _ENTRY_OVERHEAD_BYTES * len(pieces) + sum(map(len, pieces)) + sum(map(len, ids))
    )
