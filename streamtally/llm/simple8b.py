"""Vectorised Simple-8b word-aligned encoding of unsigned integers (Anh and Moffat, 2010).

The top four bits of a 64-bit word are a selector, which specifies how many equal-width values are
packed into the other 60, lowest bits first. Each word greedily packs as many values as fit. No word
spans two *blocks*, so blocks are encoded in parallel, and decoding can start at any block's offset.

A value wider than 60 bits is stored as one word with its low bits, followed by an *escape* word
with its high bits. Every word has a selector, so each can be decoded independently.
"""

from __future__ import annotations

import numpy as np

from streamtally.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 512
PAYLOAD_BITS = 60

# Values per word and their bit width, indexed by selector. Selector 0 marks an escape word.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE, SINGLE = 0, 15

_PAYLOAD_MASK = (1 << PAYLOAD_BITS) - 1


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers, returning the packed words and the word count of each block."""
    selectors = _best_selectors(values)
    starts = _find_word_starts(selectors)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= values[slot:][value_starts].astype(np.uint64) << int(
                slot * WIDTHS[selector]
            )
        words[word_indices] |= payload & _PAYLOAD_MASK

    overflows = np.flatnonzero(values[starts] > _PAYLOAD_MASK)
    if len(overflows):
        words = np.insert(
            words, overflows + 1, values[starts[overflows]] >> PAYLOAD_BITS
        )
        starts = np.insert(starts, overflows + 1, starts[overflows])
    return words, np.bincount(starts // BLOCK_VALUES)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the words of one or more complete blocks into unsigned integers."""
    selectors = (words >> PAYLOAD_BITS).astype(np.intp)
    offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        width = int(WIDTHS[selector])
        value_starts = offsets[word_indices]
        payload = words[word_indices]
        for slot in range(COUNTS[selector]):
            values[slot:][value_starts] = (payload >> slot * width) & ((1 << width) - 1)
    escapes = np.flatnonzero(selectors == ESCAPE)
    values[offsets[escapes] - 1] |= words[escapes] << PAYLOAD_BITS
    return values


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values starting there."""
    selectors = np.full(len(values), SINGLE, np.uint8)
    remaining_in_block = np.resize(
        np.arange(BLOCK_VALUES, 0, -1, np.uint16), len(values)
    )
    window_max = values
    for selector in range(SINGLE - 1, ESCAPE, -1):
        count = int(COUNTS[selector])
        step = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:-step], window_max[step:])
        fits = (window_max < 1 << int(WIDTHS[selector])) & (
            remaining_in_block[: len(window_max)] >= count
        )
        if not fits.any():
            break
        # If this selector fits, so did all those with fewer values, so decrementing is enough.
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, scanning all blocks in parallel."""
    is_start = np.zeros(len(selectors) + 1, bool)
    is_start[-1] = True
    positions = np.arange(0, len(selectors), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions += COUNTS[selectors[positions]]
        positions = positions[~is_start[positions]]
    return np.flatnonzero(is_start[:-1])
