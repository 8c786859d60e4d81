"""A generalised suffix automaton over words (Blumer et al., 1985 and 1987).

The automaton accepts every substring (sequence of consecutive words) of its input texts, using at
most two states and three edges per word. Each state represents the suffixes of its longest
substring that are longer than the longest substring of its suffix link. State 0 is the root and
represents the empty substring.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamtally.llm.arrays import lengths_to_offsets, find_roots
from streamtally.llm.words import Words


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton stored as flat arrays (about 40 bytes per word) for cheap broadcasting.

    ``edge_bounds`` holds the offsets of each state's edges, which are sorted by symbol (a word's
    index in ``vocabulary``). ``first_text`` is the index of the first text that contains a state's
    substrings.
    """

    vocabulary: pa.Array
    edge_bounds: np.ndarray
    edge_symbols: np.ndarray
    edge_targets: np.ndarray
    link: np.ndarray
    longest: np.ndarray
    first_text: np.ndarray

    @classmethod
    def of(cls, words: Words) -> SuffixAutomaton:
        """Build the automaton from tokenised texts, in time linear in the number of words."""
        encoded = words.values.dictionary_encode()
        symbols = encoded.indices.to_numpy()
        builder = _AutomatonBuilder()
        for text_idx, (start, end) in enumerate(itertools.pairwise(words.bounds)):
            state = 0
            for symbol in symbols[start:end].tolist():
                state = builder.extend(state, symbol, text_idx)

        degrees = np.fromiter(map(len, builder.edges), np.int32)
        labels = np.fromiter(itertools.chain.from_iterable(builder.edges), np.int32)
        targets = np.fromiter(
            (t for edges in builder.edges for t in edges.values()), np.int32
        )
        order = np.lexsort([labels, np.repeat(np.arange(len(degrees)), degrees)])
        return cls(
            encoded.dictionary,
            lengths_to_offsets(degrees).astype(np.int32),
            labels[order],
            targets[order],
            np.array([0, *builder.link[1:]], np.int32),
            np.array(builder.longest, np.int32),
            np.array(builder.first_text, np.int32),
        )

    def __getstate__(self) -> dict:
        """Delta-encode the arrays into byte planes, which compress to about 25% of their size."""
        planes = {
            name: np.diff(values, prepend=0)
            .astype("<i4")
            .view(np.uint8)
            .reshape(-1, 4)
            .T.copy()
            for name, values in vars(self).items()
            if name != "vocabulary"
        }
        return {
            "words": self.vocabulary.view(pa.large_binary()).to_pylist(),
            "planes": planes,
        }

    def __setstate__(self, state: dict) -> None:
        vocabulary = pa.array(state["words"], pa.large_binary()).view(pa.large_string())
        vars(self)["vocabulary"] = vocabulary
        for name, planes in state["planes"].items():
            vars(self)[name] = np.cumsum(planes.T.ravel().view("<i4"), dtype=np.int32)

    def match(self, words: Words, min_length: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return matching statistics: state and length of the longest match ending at each word.

        Both are 0 for out-of-vocabulary words and for runs of known words shorter than
        ``min_length``.
        """
        symbols = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        starts, ends = words.runs(symbols >= 0)
        long_enough = ends - starts >= min_length
        states, lengths = np.zeros((2, len(words)), np.int64)
        for start, end in zip(
            starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True
        ):
            states[start:end], lengths[start:end] = self._stream(
                symbols[start:end].tolist()
            )
        return states, lengths

    def suffix_states(self, length: int) -> np.ndarray:
        """Map each state to the state of its ``length``-word suffix, or to itself if too short."""
        state_ids = np.arange(len(self.link))
        return find_roots(
            np.where(self.longest[self.link] >= length, self.link, state_ids)
        )

    def _stream(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        offsets = self.edge_bounds.data
        labels = self.edge_symbols.data
        targets = self.edge_targets.data
        link = self.link.data
        longest = self.longest.data
        states, lengths = [], []
        state = length = 0
        for symbol in symbols:
            # The root has an edge for every symbol, so following suffix links always terminates.
            while True:
                end = offsets[state + 1]
                edge = bisect_left(labels, symbol, offsets[state], end)
                if edge < end and labels[edge] == symbol:
                    break
                state = link[state]
                length = longest[state]
            state, length = targets[edge], length + 1
            states.append(state)
            lengths.append(length)
        return states, lengths


class _AutomatonBuilder:
    """Mutable state for building a suffix automaton incrementally."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        self.first_text = [0]

    def extend(self, last: int, symbol: int, text_idx: int) -> int:
        """Append ``symbol`` to the prefix ending at state ``last`` and return the next state."""
        if symbol in self.edges[last]:
            return self._exact_successor(last, symbol)
        state = self._add({}, 0, self.longest[last] + 1, text_idx)
        while last >= 0 and symbol not in self.edges[last]:
            self.edges[last][symbol] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._exact_successor(last, symbol)
        return state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Get or create the state whose longest substring is that of ``state`` plus ``symbol``."""
        target = self.edges[state][symbol]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        edges = dict(self.edges[target])
        clone = self._add(edges, self.link[target], length, self.first_text[target])
        self.link[target] = clone
        while state >= 0 and self.edges[state][symbol] == target:
            self.edges[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add(
        self, edges: dict[int, int], link: int, longest: int, text_idx: int
    ) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.longest.append(longest)
        self.first_text.append(text_idx)
        return len(self.edges) - 1
