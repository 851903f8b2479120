"""Detect and mask credentials in text.

Three regexes match well-known formats. A token-efficiency test then finds the rest: a BPE vocabulary
encodes natural language as long tokens but random strings as tokens of one or two characters. Digests and
identifiers tokenize just as poorly but are harmless, so an allowlist excludes them from that test.

Each row is scanned in full and independently, with no shuffle. Null or empty texts have no secrets, and null
ids and duplicate rows do not affect detection.
"""

import base64
import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.llm.documents import unique_column_name, with_updated_text
from stormledger.llm.pieces import resolve_tokenizer_path
from stormledger.llm.tasks import map_texts, broadcast_with_worker_cache
from stormledger.llm.words import merge_spans, split_around_spans

RANKS_FILE = "byte_bpe_50k.tiktoken"
MAX_CHARS_PER_TOKEN = 2.0
MASK = "[SECRET]"
RANDOM_KIND = "random"


class SecretPattern(NamedTuple):
    """A detection rule: the secret's kind, its regex, the value's capture group and the value's minimum length."""

    kind: str
    pattern: re.Pattern
    value_group: int
    min_length: int


class SecretMatch(NamedTuple):
    """A match span in code points, end exclusive. The part before ``value_start`` only names the secret."""

    kind: str
    start: int
    end: int
    value_start: int


_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern(
        "assign", re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 12
    ),
    SecretPattern("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    SecretPattern("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")

_ALLOWLIST_PATTERN = re.compile(
    r"""
      (0x)?([0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})
    | [0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}       # UUID
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                              # ULID
    | (md5|sha1|sha256|sha384|sha512)-.+                       # integrity digest
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                               # content identifier
    | [a-z]*+([A-Z][a-z]{2,}+)++[0-9]*+                        # camelCase name
    | [-_/+]*+(([A-Z]?[a-z]++|[A-Z]*+)[0-9]*+([-_/+]++|$))++   # word, number, snake_case name, slug or path
    """,
    re.VERBOSE,
)

# Pre-tokenization regex for byte-level BPE rank files.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in word length, so long candidates are tokenized in chunks.
_CHUNK_CHARS = 512


def find_secrets(
    docs: DataFrame,
    ranks_file: str = RANKS_FILE,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of ``SecretMatch`` structs ordered by start and then kind."""
    result_type = (
        "array<struct<kind string, start bigint, end bigint, value_start bigint>>"
    )
    matches = _build_scan_column(
        docs, ranks_file, max_chars_per_token, lambda _, secrets: secrets, result_type
    )
    return docs.withColumn("secrets", matches)


def mask_secrets(
    docs: DataFrame,
    ranks_file: str = RANKS_FILE,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Replace each secret value with ``MASK``, preserving all rows and columns. Texts without secrets are unchanged."""
    masked_col = unique_column_name(docs, "masked")
    scanned = docs.withColumn(
        masked_col,
        _build_scan_column(docs, ranks_file, max_chars_per_token, _mask_text, "string"),
    )
    return with_updated_text(scanned, F.col(masked_col)).drop(masked_col)


def find_secrets_in_text(
    text: str, encoding: tiktoken.Encoding, max_chars_per_token: float
) -> list[SecretMatch]:
    """Return the ``SECRET_PATTERNS`` matches, plus any random-looking strings they do not fully cover."""
    secrets = [
        SecretMatch(rule.kind, *match.span(), match.start(rule.value_group))
        for rule in SECRET_PATTERNS
        for match in rule.pattern.finditer(text)
        if len(match[rule.value_group]) >= rule.min_length
    ]
    covered = bytearray(len(text))
    for secret in secrets:
        covered[secret.start : secret.end] = b"\1" * (secret.end - secret.start)
    for match in _CANDIDATE_PATTERN.finditer(text):
        if all(covered[match.start() : match.end()]) or _ALLOWLIST_PATTERN.fullmatch(
            match[0]
        ):
            continue
        if len(match[0]) < max_chars_per_token * _count_tokens(match[0], encoding):
            secrets.append(SecretMatch(RANDOM_KIND, *match.span(), match.start()))
    return sorted(secrets, key=lambda secret: secret.start)


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """Build a tokenizer from the contents of a BPE rank file."""
    token_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "secret-scan",
        pat_str=_WORD_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    )


def _build_scan_column(
    docs: DataFrame,
    ranks_file: str,
    max_chars_per_token: float,
    result_fn: Callable,
    result_type: str,
) -> Column:
    """Build a column that scans each text and returns ``result_fn(text, secrets)``."""
    get_encoding = broadcast_with_worker_cache(
        docs.sparkSession,
        resolve_tokenizer_path(ranks_file).read_bytes(),
        load_encoding,
    )
    prefilter_pattern = "(?i)" + "|".join(
        pattern.pattern
        for pattern in (*(rule.pattern for rule in SECRET_PATTERNS), _CANDIDATE_PATTERN)
    )

    def scan_batch(raw_texts: list[bytes]) -> list:
        # Prefilter with Arrow's linear-time regex engine so most texts skip the four slower regex passes.
        candidate_mask = pc.match_substring_regex(
            pa.array(raw_texts, pa.large_binary()), prefilter_pattern
        ).to_pylist()
        texts = (
            text.decode(errors="replace") if is_candidate else ""
            for text, is_candidate in zip(raw_texts, candidate_mask)
        )
        return [
            result_fn(
                text, find_secrets_in_text(text, get_encoding(), max_chars_per_token)
            )
            for text in texts
        ]

    return map_texts(scan_batch, result_type, "text")


def _count_tokens(candidate: str, encoding: tiktoken.Encoding) -> int:
    starts = range(0, len(candidate), _CHUNK_CHARS)
    return sum(
        len(encoding.encode_ordinary(candidate[start : start + _CHUNK_CHARS]))
        for start in starts
    )


def _mask_text(text: str, secrets: list[SecretMatch]) -> str | None:
    value_spans = merge_spans((secret.value_start, secret.end) for secret in secrets)
    return MASK.join(split_around_spans(text, value_spans)) if value_spans else None
