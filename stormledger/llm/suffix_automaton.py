"""A generalised suffix automaton over the words of many items, stored in flat arrays.

It recognises every n-gram of every item (Blumer et al., "Complete inverted files for efficient text
retrieval and analysis", 1987). For each word of an input text, it finds the longest n-gram ending there that
occurs in any item. The n-grams that count as contamination, called windows, are recorded on its states.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

from stormledger.llm.ragged import find_sorted, lengths_to_offsets, concat_ranges

_ROOT = 0
_NO_STATE = -1
# Start a new cursor at this interval even inside a match, so that long matches still benefit from vectorisation.
_READER_SPACING = 256


class SuffixAutomaton(NamedTuple):
    """An array-backed suffix automaton. Token ids start at 1; 0 is reserved for out-of-vocabulary words."""

    vocabulary: dict[bytes, int]
    # Transitions: from the root by token id, and from all states by the sorted key ``state << 32 | token``.
    from_root: np.ndarray
    keys: np.ndarray
    targets: np.ndarray
    # Per state: its suffix link, the length of its longest n-gram, and the longest window that is a suffix of it.
    links: np.ndarray
    depths: np.ndarray
    longest_windows: np.ndarray
    # Per window: its length, the longest window that is a proper suffix of it, and the items that contain it.
    window_lengths: np.ndarray
    shorter_windows: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray

    def longest_matches(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word.

        A match cannot span a bigram that occurs in no item, so the text splits into independent spans that
        are scanned in lockstep. A cursor stops once it no longer improves on the match already recorded.
        """
        tokens = np.fromiter(
            map(self.vocabulary.get, chain(words, [b""]), repeat(0)),
            np.int64,
            len(words) + 1,
        )
        in_vocabulary = tokens > 0
        states = self.from_root[tokens]
        lengths = in_vocabulary.astype(np.int32)

        bigram_starts = np.flatnonzero(in_vocabulary[:-1] & in_vocabulary[1:])
        bigram_starts = bigram_starts[
            self._follow(states[bigram_starts], tokens[bigram_starts + 1]) != _NO_STATE
        ]
        cursors = bigram_starts[
            (np.diff(bigram_starts, prepend=-2) > 1)
            | (bigram_starts % _READER_SPACING == 0)
        ]
        while len(cursors := cursors[in_vocabulary[cursors + 1]]):
            next_states, next_lengths = self._advance(
                states[cursors], lengths[cursors], tokens[cursors + 1]
            )
            is_longer = next_lengths > lengths[cursors + 1]
            cursors = cursors[is_longer] + 1
            states[cursors], lengths[cursors] = (
                next_states[is_longer],
                next_lengths[is_longer],
            )
        return states[:-1], lengths[:-1]

    def occurrences(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted end positions and the ids of all windows found in the output of ``longest_matches``."""
        ends = np.flatnonzero(self.longest_windows[states] != _NO_STATE)
        candidates = np.stack([ends, self.longest_windows[states[ends]]])
        matches = [candidates[:, :0]]
        while candidates.size:
            ends, windows = candidates
            matches.append(candidates[:, self.window_lengths[windows] <= lengths[ends]])
            shorter_windows = self.shorter_windows[windows]
            candidates = np.stack([ends, shorter_windows])[
                :, shorter_windows != _NO_STATE
            ]
        ends, windows = np.concatenate(matches, axis=1)
        order = np.argsort(ends)
        return ends[order], windows[order]

    def holders(self, windows: np.ndarray) -> np.ndarray:
        """Return the distinct indices of the items that contain any of the given windows."""
        windows = np.unique(windows)
        starts = self.item_offsets[windows]
        return np.unique(
            self.items[concat_ranges(starts, self.item_offsets[windows + 1] - starts)]
        )

    def _follow(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        indices, found = find_sorted(self.keys, states.astype(np.int64) << 32 | tokens)
        return np.where(found, self.targets[indices], _NO_STATE)

    def _advance(
        self, states: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one in-vocabulary token, following suffix links until a transition exists."""
        targets = self._follow(states, tokens)
        while len(unmatched := np.flatnonzero(targets == _NO_STATE)):
            states[unmatched] = self.links[states[unmatched]]
            lengths[unmatched] = self.depths[states[unmatched]]
            targets[unmatched] = self._follow(states[unmatched], tokens[unmatched])
        return targets, lengths + 1


def build_automaton(
    items: Sequence[list[bytes]], window_lengths: Sequence[int]
) -> SuffixAutomaton:
    """Build an automaton from the items' words. An item's windows are its n-grams of that item's window length."""
    vocabulary = {
        word: token
        for token, word in enumerate(dict.fromkeys(chain.from_iterable(items)), 1)
    }
    sequences = [[vocabulary[word] for word in words] for words in items]
    builder = _AutomatonBuilder()
    for tokens in sequences:
        builder.add(tokens)

    items_by_window = defaultdict(set)
    for item_index, (tokens, length) in enumerate(zip(sequences, window_lengths)):
        for state in builder.window_states(tokens, length):
            items_by_window[state, length].add(item_index)
    windows = sorted(items_by_window)
    windows_by_state = defaultdict(list)
    for window, (state, _) in enumerate(windows):
        windows_by_state[state].append(window)

    longest_windows = [_NO_STATE] * len(builder.links)
    shorter_windows = [_NO_STATE] * len(windows)
    for state in sorted(range(1, len(builder.links)), key=builder.depths.__getitem__):
        longest_windows[state] = longest_windows[builder.links[state]]
        for window in windows_by_state.get(state, ()):
            shorter_windows[window], longest_windows[state] = (
                longest_windows[state],
                window,
            )

    keys = np.fromiter(
        (
            state << 32 | token
            for state, edges in enumerate(builder.moves)
            for token in edges
        ),
        np.int64,
    )
    targets = np.fromiter(
        chain.from_iterable(edges.values() for edges in builder.moves), np.int32
    )
    order = np.argsort(keys)
    return SuffixAutomaton(
        vocabulary=vocabulary,
        from_root=np.array(
            [
                builder.moves[_ROOT].get(token, _ROOT)
                for token in range(len(vocabulary) + 1)
            ],
            np.int32,
        ),
        keys=keys[order],
        targets=targets[order],
        links=np.array(builder.links, np.int32),
        depths=np.array(builder.depths, np.int32),
        longest_windows=np.array(longest_windows, np.int32),
        window_lengths=np.array([length for _, length in windows], np.int32),
        shorter_windows=np.array(shorter_windows, np.int32),
        item_offsets=lengths_to_offsets(
            [len(items_by_window[window]) for window in windows]
        ),
        items=np.fromiter(
            chain.from_iterable(items_by_window[window] for window in windows), np.int32
        ),
    )


class _AutomatonBuilder:
    """Builds a suffix automaton incrementally using the standard online construction."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [_NO_STATE]
        self.depths = [0]

    def add(self, tokens: list[int]) -> None:
        """Add a token sequence so that the automaton recognises all of its n-grams."""
        last = _ROOT
        for token in tokens:
            if token in self.moves[last]:
                last = self._exact_successor(last, token)
                continue
            state = last
            last = self._new_state({}, _ROOT, self.depths[last] + 1)
            while state != _NO_STATE and token not in self.moves[state]:
                self.moves[state][token] = last
                state = self.links[state]
            if state != _NO_STATE:
                self.links[last] = self._exact_successor(state, token)

    def window_states(self, tokens: list[int], length: int) -> list[int]:
        """Return the state of each n-gram of ``length`` tokens in a previously added sequence."""
        states, state = [], _ROOT
        for token in tokens:
            state = self.moves[state][token]
            while self.depths[self.links[state]] >= length:
                state = self.links[state]
            states.append(state)
        return states[length - 1 :]

    def _new_state(self, transitions: dict[int, int], link: int, depth: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.depths.append(depth)
        return len(self.links) - 1

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self.moves[state][token]
        if self.depths[target] == self.depths[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.links[target], self.depths[state] + 1
        )
        self.links[target] = clone
        while state != _NO_STATE and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone
