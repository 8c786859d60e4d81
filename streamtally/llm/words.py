"""Word tokenization and span operations for batches of texts, working directly on UTF-8 bytes.

All word separators are ASCII, so texts never need to be decoded.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from streamtally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    positions_to_rows,
    row_sums,
)

# Spans within a text, as zero-based word offsets. The end is exclusive.
SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class WordSplitSettings:
    """Tokenizer settings: the separator bytes and whether to lowercase ASCII letters."""

    separators: bytes
    lower_case: bool = False


CASE_SENSITIVE = WordSplitSettings(string.whitespace.encode())
LOWER_CASED = WordSplitSettings(string.whitespace.encode(), lower_case=True)
ALPHANUMERIC = WordSplitSettings(
    bytes(c for c in range(128) if not chr(c).isalnum()), lower_case=True
)


class Words:
    """A batch of texts tokenized into one flat array of words. Null texts have no words.

    Text ``i`` has ``counts[i]`` words, stored in ``values[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: pa.Array, rule: WordSplitSettings) -> None:
        self._is_null = texts.is_null()
        self._bytes, self._text_bounds = _flatten(texts)
        word_byte_table = bytes(byte not in rule.separators for byte in range(256))
        is_word_byte = np.frombuffer(self._bytes.translate(word_byte_table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self._text_bounds] = False
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self._ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

        self.sizes = self._ends - self._starts
        self.bounds = np.searchsorted(self._starts, self._text_bounds)
        self.counts = np.diff(self.bounds)
        word_bytes = self._bytes.translate(None, rule.separators)
        self.values = _build_string_array(
            word_bytes.lower() if rule.lower_case else word_bytes, self.sizes
        )

    def __len__(self) -> int:
        return len(self.values)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat word positions to text indices and word offsets within those texts."""
        text_indices = positions_to_rows(self.bounds, positions)
        return text_indices, positions - self.bounds[text_indices]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every ``width``-word sliding window within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        vocabulary = encoded.dictionary.view(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]

    def join(self, positions: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` into space-separated texts of ``counts`` words each."""
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), self.values.take(positions)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string()))

    def cover(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words in any of the given ranges of the flat array."""
        size = len(self) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0

    def cover_spans(self, spans: pa.ListArray) -> np.ndarray:
        """Convert per-text spans (``SPANS_TYPE``) to a boolean word mask."""
        text_indices = np.repeat(
            np.arange(len(spans)), spans.value_lengths().fill_null(0)
        )
        starts, ends = (
            self.bounds[text_indices]
            + np.minimum(offsets.to_numpy(), self.counts[text_indices])
            for offsets in spans.flatten().flatten()
        )
        return self.cover(starts, ends)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal runs of masked words, split at text boundaries."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Convert a boolean word mask to maximal per-text spans (``SPANS_TYPE``)."""
        starts, ends = self.runs(mask)
        text_indices, offsets = self.locate(starts)
        spans = pa.StructArray.from_arrays(
            [offsets, offsets + ends - starts], ["start", "end"]
        )
        return to_list_array(spans, text_indices, len(self.counts))

    def without(self, mask: np.ndarray) -> pa.Array:
        """Remove each run of masked words from the texts, preserving all other bytes and nulls."""
        starts, ends = self.runs(mask)
        byte_starts = self._starts[starts]
        byte_lengths = self._ends[ends - 1] - byte_starts
        gaps = zip(
            [0, *(byte_starts + byte_lengths)],
            [*byte_starts, len(self._bytes)],
            strict=True,
        )
        retained_bytes = b"".join(self._bytes[start:end] for start, end in gaps)
        removed_sizes = row_sums(byte_lengths, np.searchsorted(starts, self.bounds))
        return pc.if_else(
            self._is_null,
            None,
            _build_string_array(
                retained_bytes, np.diff(self._text_bounds) - removed_sizes
            ),
        )


def _flatten(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    values = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    return b"".join(values.to_numpy(zero_copy_only=False)), offsets


def _build_string_array(content: bytes, sizes: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(lengths_to_offsets(sizes))
    return pa.LargeStringArray.from_buffers(len(sizes), offsets, pa.py_buffer(content))
