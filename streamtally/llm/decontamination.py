"""Detect and remove benchmark contamination in training documents.

The normalised benchmark items are compiled into a generalised suffix automaton and broadcast. Each
document is scanned word by word while tracking the longest match, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    greatest,
    lit,
    octet_length,
    sort_array,
    when,
    xxhash64,
)

from streamtally.functions.columns import named
from streamtally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_roots,
    positions_to_rows,
    row_sums,
)
from streamtally.llm.automaton import SuffixAutomaton
from streamtally.llm.frames import pack_columns, unpack_columns, with_bounded_shards
from streamtally.llm.tasks import with_kernel_columns
from streamtally.llm.words import ALPHANUMERIC, SPANS_TYPE, Words
from streamtally.session import stage

_CONTAMINATION_COLUMNS = (
    "n_words",
    "n_hit",
    "longest_match",
    "item_ids",
    "hit_spans",
    "clean_text",
)


@dataclass(frozen=True)
class ContaminationSettings:
    """Settings for flagging a document as contaminated.

    A *window* is ``window`` consecutive words of a benchmark item, or the whole item if it is
    shorter. A *hit* is a document word inside any occurrence of a window. A document is
    contaminated when its fraction of hits reaches ``coverage``. Words are runs of letters, digits
    and non-ASCII characters, and matching is case-insensitive for ASCII letters only.

    Each automaton indexes up to ``automaton_bytes`` of items, plus at most one more item. Larger
    benchmarks take multiple passes over the documents and produce the same result.
    """

    window: int = 13
    coverage: Fraction = Fraction(1, 20)
    automaton_bytes: int = 8 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("A window needs at least one word.")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Match each document against the benchmark ``items`` (columns ``item_id`` and ``text``).

    Adds ``n_words``, ``n_hit``, ``longest_match`` (in words, among matches containing a window),
    ``item_ids`` (distinct, sorted as strings), ``hit_spans``, ``clean_text`` (the text with those
    spans removed) and ``contaminated``.

    Null and empty texts have no words and are never flagged. If ``items`` is empty, no document is
    flagged. Texts are never truncated. Rows are evaluated independently, so duplicate rows get
    identical results. Duplicate items count once. An item with a null ID produces hits but is
    omitted from ``item_ids``.
    """
    matches = pack_columns(
        docs,
        longest_match=lit(0),
        item_ids=array().cast("array<string>"),
        hit_spans=array().cast(SPANS_TYPE),
    )
    for shard_idx, shard in enumerate(
        _iter_item_shards(items, settings.automaton_bytes)
    ):
        if shard_idx:
            matches = stage(matches.drop("clean_text"), "contamination")
        matches = _scan(matches, text_col, _BenchmarkIndex.of(shard, settings.window))
    n_hit = col("n_hit")
    threshold = Fraction(settings.coverage).limit_denominator()
    meets_threshold = (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return unpack_columns(
        matches.withColumn("contaminated", (n_hit > 0) & meets_threshold),
        *_CONTAMINATION_COLUMNS,
        "contaminated",
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
    text_col: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Drop contaminated documents and remove the hit spans from the remaining ones.

    Documents with no hits, including those with null text, are unchanged. For modified documents,
    the column named by ``length``, if any, is updated to the remaining character count.
    """
    matches = find_contamination(
        pack_columns(docs, text=named(text_col)), items, settings
    )
    uncontaminated = matches.filter(~col("contaminated"))
    columns = {name: col("row")[name] for name in docs.columns} | {
        text_col: col("clean_text")
    }
    if length in columns:
        has_hits = col("n_hit") > 0
        columns[length] = when(has_hits, F.length("clean_text")).otherwise(
            columns[length]
        )
    return uncontaminated.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _iter_item_shards(items: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Lazily yield the items as size-bounded Arrow tables. Always yields at least one table."""
    items = items.select(col("item_id").cast("string"), col("text").cast("string"))
    sized = items.filter(col("text").isNotNull()).withColumns(
        {"size": octet_length("text") + 1, "place": xxhash64("item_id", "text")}
    )
    total_bytes = sized.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= max_bytes:
        yield sized.toArrow()
        return
    sharded = stage(
        with_bounded_shards(sized.distinct(), ["place"], "size", max_bytes), "items"
    )
    for (shard_id,) in sharded.select("shard").distinct().collect():
        yield sharded.filter(col("shard") == shard_id).toArrow()


def _scan(matches: DataFrame, text_col: str, index: _BenchmarkIndex) -> DataFrame:
    """Scan the documents against one benchmark index and merge the results into ``matches``."""
    broadcast_index = matches.sparkSession.sparkContext.broadcast(index)
    scanned = with_kernel_columns(
        matches,
        lambda texts, spans: broadcast_index.value.scan(texts, spans),
        "n_words long, n_hit long, longest long, items array<string>,"
        f" hit_spans {SPANS_TYPE}, clean_text string",
        col("row")[text_col].cast("string"),
        col("hit_spans"),
    )
    merged_cols = {
        "longest_match": greatest("longest_match", "longest"),
        "item_ids": sort_array(array_compact(array_union("item_ids", "items"))),
    }
    return scanned.withColumns(merged_cols).drop("longest", "items")


@dataclass(frozen=True)
class _BenchmarkIndex:
    """A suffix automaton over benchmark items, with a mapping from window states to items.

    Each state represents at most one window. ``nearest_window`` is the first window state on a
    state's suffix link path, or 0 if there is none. ``holders`` stores the indices of the items
    containing each window, and ``holder_bounds`` stores each state's offsets into it.
    """

    automaton: SuffixAutomaton
    window: int
    shortest_window: int
    nearest_window: np.ndarray
    holder_bounds: np.ndarray
    holders: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkIndex:
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
        automaton = SuffixAutomaton.of(words)
        states, lengths = automaton.match(words)
        window_sizes = np.repeat(np.minimum(words.counts, window), words.counts)
        ends = np.flatnonzero(lengths >= window_sizes)
        windows, item_indices = _distinct_pairs(
            automaton.suffix_states(window)[states[ends]],
            positions_to_rows(words.bounds, ends),
        )
        n_items = np.bincount(windows, minlength=len(automaton.link))
        nearest = find_roots(
            np.where(n_items > 0, np.arange(len(n_items)), automaton.link)
        )
        shortest = int(window_sizes.min(initial=window))
        item_ids = items["item_id"].combine_chunks()
        return cls(
            automaton,
            window,
            shortest,
            nearest,
            lengths_to_offsets(n_items),
            item_indices,
            item_ids,
        )

    def scan(self, texts: pa.Array, previous_spans: pa.ListArray) -> tuple:
        words = Words(texts, ALPHANUMERIC)
        states, lengths = self.automaton.match(words, self.shortest_window)
        ends, windows = self._occurrences(states, lengths)
        is_hit = words.cover(ends + 1 - self._width(windows), ends + 1)
        is_hit |= words.cover_spans(previous_spans)

        rows = positions_to_rows(words.bounds, ends)
        longest = np.zeros(len(texts), np.int64)
        np.maximum.at(longest, rows, lengths[ends])
        n_hit = row_sums(is_hit, words.bounds)
        item_ids = self._items(rows, windows, len(texts))
        return (
            words.counts,
            n_hit,
            longest,
            item_ids,
            words.spans(is_hit),
            words.without(is_hit),
        )

    def _width(self, windows: np.ndarray) -> np.ndarray:
        return np.minimum(self.automaton.longest[windows], self.window)

    def _occurrences(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the last word's position and the state for every occurrence of a window."""
        matches = [np.zeros((2, 0), np.int64)]
        ends = np.flatnonzero(lengths)
        windows = self.nearest_window[states[ends]]
        while windows.any():
            ends = ends[windows > 0]
            windows = windows[windows > 0]
            matches.append(
                np.stack([ends, windows])[:, lengths[ends] >= self._width(windows)]
            )
            windows = self.nearest_window[self.automaton.link[windows]]
        return np.concatenate(matches, axis=1)

    def _items(
        self, rows: np.ndarray, windows: np.ndarray, n_rows: int
    ) -> pa.ListArray:
        rows, windows = _distinct_pairs(rows, windows)
        starts = self.holder_bounds[windows]
        counts = self.holder_bounds[windows + 1] - starts
        rows, item_indices = _distinct_pairs(
            np.repeat(rows, counts), self.holders[concat_ranges(starts, counts)]
        )
        return to_list_array(self.item_ids.take(item_indices), rows, n_rows)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)
