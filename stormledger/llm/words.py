"""Word-level utilities for UTF-8 text: tokenization, byte offsets, hashing and span removal.

A byte table is a ``bytes.translate`` table that maps every separator to a space. A span is a half-open
``(start, end)`` interval.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_SPACE = ord(" ")

# Words are delimited by ASCII whitespace.
VERBATIM_BYTE_TABLE = bytes(
    _SPACE if bytes([code]).isspace() else code for code in range(256)
)
# Words are runs of alphanumeric or non-ASCII bytes, with A-Z lowercased.
NORMALIZED_BYTE_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else _SPACE for code in range(256)
).lower()

# 2**64 divided by the golden ratio. It is odd, so multiplication is invertible modulo 2**64.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

Span = tuple[int, int]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words. Null text gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. The pattern skips single spaces to avoid per-word allocations."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_pattern, " ")
    )


def find_word_offsets(text: bytes, byte_table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word."""
    is_word_byte = (
        np.frombuffer(b" " + text.translate(byte_table) + b" ", np.uint8) != _SPACE
    )
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    return boundaries[::2], boundaries[1::2]


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every n-gram of word hashes, at a cost independent of ``n``."""
    if len(hashes) < n:
        return hashes[:0]
    powers = np.cumprod(np.full(len(hashes), HASH_MULTIPLIER, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes) - n + 1, pow(HASH_MULTIPLIER, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (prefix_sums[n:] - prefix_sums[:-n]) * inverse_powers


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: bytes | str, spans: Iterable[Span]) -> list:
    """Return the text segments before, between and after the spans, which must already be merged."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def replace_word_spans(
    text: bytes, spans: list[Span], byte_table: bytes, replacement: bytes = b""
) -> bytes:
    """Replace each merged span of word indices with ``replacement``, leaving all other bytes unchanged."""
    starts, ends = find_word_offsets(text, byte_table)
    return replacement.join(
        split_around_spans(
            text, ((starts[start], ends[end - 1]) for start, end in spans)
        )
    )
