"""Static range asymmetric numeral system (rANS) codec for token ids.

Blocks share one frequency table. Each block assigns its symbols round-robin to ``LANES`` coder states,
which share one interleaved stream of 32-bit words (Giesen, "Interleaved entropy coders", 2014). The
states at the start of a block form a checkpoint, so each block can be decoded independently. Each step
is vectorized with NumPy across all lanes and blocks.
"""

from typing import NamedTuple

import numpy as np

from stormledger.llm.ragged import lengths_to_offsets

LANES = 32
BLOCK_SYMBOLS = 1 << 15
PRECISION_BITS = 20

_TOTAL_FREQUENCY = 1 << PRECISION_BITS
_WORD_BITS = 32
# States always stay between this bound and 2**32 times this bound.
_STATE_LOWER_BOUND = 1 << 31


class EncodedBlocks(NamedTuple):
    """Consecutive encoded blocks."""

    checkpoints: np.ndarray
    word_counts: np.ndarray
    words: np.ndarray


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale positive counts to frequencies that are each at least 1 and sum to ``2 ** PRECISION_BITS``."""
    if len(counts) > _TOTAL_FREQUENCY:
        raise ValueError(f"a table holds at most {_TOTAL_FREQUENCY} different symbols")
    frequencies = 1 + counts * (_TOTAL_FREQUENCY - len(counts)) // counts.sum()
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


def encode(symbols: np.ndarray, frequencies: np.ndarray) -> EncodedBlocks:
    """Encode a non-empty array of symbols, given as indices into ``frequencies``."""
    n_blocks, n_steps = _block_dimensions(len(symbols))
    # Pad the last block with a symbol of probability one, which leaves the state unchanged.
    lane_symbols = np.full(n_blocks * n_steps * LANES, len(frequencies), np.uint32)
    lane_symbols[: len(symbols)] = symbols
    lane_symbols = lane_symbols.reshape(n_blocks, n_steps, LANES)
    freqs = np.append(frequencies, _TOTAL_FREQUENCY).astype(np.uint64)
    cumulative_freqs = np.append(lengths_to_offsets(frequencies)[:-1], 0).astype(
        np.uint64
    )

    states = np.full((n_blocks, LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(lane_symbols.shape, np.uint32)
    emitted = np.empty(lane_symbols.shape, bool)
    for step in reversed(range(n_steps)):
        symbol = lane_symbols[:, step].astype(np.intp)
        freq = freqs[symbol]
        needs_renorm = states >= freq * (
            _STATE_LOWER_BOUND >> PRECISION_BITS << _WORD_BITS
        )
        words[:, step], emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            np.where(needs_renorm, states >> _WORD_BITS, states), freq
        )
        states = (quotient << PRECISION_BITS) + remainder + cumulative_freqs[symbol]
    return EncodedBlocks(states, emitted.sum(axis=(1, 2)), words[emitted])


def decode(
    encoded: EncodedBlocks, frequencies: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Decode ``n_symbols`` symbols from consecutive blocks."""
    n_blocks, n_steps = _block_dimensions(n_symbols)
    freqs = frequencies.astype(np.int64)
    cumulative_freqs = lengths_to_offsets(frequencies)
    slot_to_symbol = np.repeat(
        np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies))), freqs
    )
    words = np.append(encoded.words, np.uint32(0))

    states = encoded.checkpoints.astype(np.int64).ravel()
    cursors = lengths_to_offsets(encoded.word_counts)[:-1]
    lane_symbols = np.empty((n_blocks, n_steps, LANES), slot_to_symbol.dtype)
    for step in range(n_steps):
        slot = states & (_TOTAL_FREQUENCY - 1)
        symbol = slot_to_symbol[slot].astype(np.intp)
        lane_symbols[:, step] = symbol.reshape(n_blocks, LANES)
        states = (
            freqs[symbol] * (states >> PRECISION_BITS) + slot - cumulative_freqs[symbol]
        )

        # Renormalize: lanes below the lower bound read their block's next words, in lane order.
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        block_indices = renorm_lanes // LANES
        words_read = np.bincount(block_indices, minlength=n_blocks)
        cursors += words_read
        word_indices = (cursors - np.cumsum(words_read))[block_indices] + np.arange(
            len(renorm_lanes)
        )
        states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | words.take(
            word_indices, mode="clip"
        )
    return lane_symbols.ravel()[:n_symbols]


def _block_dimensions(n_symbols: int) -> tuple[int, int]:
    """Return the number of blocks needed for ``n_symbols`` and the number of steps in the largest block."""
    return -(-n_symbols // BLOCK_SYMBOLS), -(-min(n_symbols, BLOCK_SYMBOLS) // LANES)
