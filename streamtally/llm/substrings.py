"""Exact substring deduplication: remove long spans that also occur in an earlier document.

The *reference* is split into shards of bounded size. Executors build a suffix automaton per shard,
the automata are broadcast, and the documents' words are run through them to compute matching
statistics. Maximal matching spans that reach the length threshold, a *window*, are removed.

Matching the whole corpus against itself would be quadratic, so hashes prefilter the candidates.
Only an exact automaton match on the words causes a removal, so a 64-bit hash collision can at
worst leave a duplicate window in place.

1. Identical windows have the same *anchor*, the minimum hash of their shorter n-grams (Schleimer
   et al., "Winnowing", 2003). Windows whose anchor occurs in no other document are skipped. The
   rest are merged into candidate *passages*, which are deduplicated.
2. The reference consists of the passages that others may duplicate. If two passages share an
   anchor, the earlier one is used. If more do, the earliest one with each window hash is used.
3. A small number of automata are broadcast to all executors. If there are many, each is routed
   only to the tasks that process its candidate passages, and none is collected to the driver.
"""

from __future__ import annotations

import functools
import pickle
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from streamtally.functions.columns import sha256_digest, named
from streamtally.llm.arrays import (
    lengths_to_offsets,
    hash_pair,
    concat_ranges,
    row_sums,
    sliding_reduce,
)
from streamtally.llm.automaton import SuffixAutomaton
from streamtally.llm.frames import (
    broadcast_if_small,
    join_sparse,
    pack_columns,
    unpack_columns,
    with_bounded_shards,
)
from streamtally.llm.tasks import flat_map, slice_by_bytes, with_kernel_columns
from streamtally.llm.words import CASE_SENSITIVE, SPANS_TYPE, Words
from streamtally.operators.joins import null_safe_join
from streamtally.session import parallelism, stage

# Longer passages are split into overlapping chunks so that no document is too long for a shard.
WINDOWS_PER_PASSAGE = 2048
# Anchor length relative to the window. Longer anchors give fewer chance matches but more anchors.
ANCHOR_FRACTION = 0.4

_MATCH_SCHEMA = "passage long, first long, end long, earliest long"


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Settings for removing duplicate spans of at least ``window`` words.

    The other fields only affect the execution plan. A shard holds at most ``shard_words`` words
    plus one passage, and up to ``broadcast_shards`` automata are broadcast to all executors. With
    more shards, a task matches up to ``lane_words`` words against one automaton at a time,
    regardless of how many documents share its passages.
    """

    window: int = 50
    shard_words: int = 128 * 1024
    broadcast_shards: int = 4
    lane_words: int = 2 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("A window needs at least one word.")


def remove_duplicate_substrings(
    docs: DataFrame,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller integer id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, not the deduplicated output, and repeats within a document are kept. Adds
    ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``, the text without those spans.

    A null text has no words and stays null. Texts are never truncated. Rows with the same id are
    not deduplicated against each other, so duplicate rows get identical results. Rows with a null
    id are excluded from matching and keep all their words. Empty input returns an empty DataFrame.
    """
    text = col("row")[text_col].cast("string")
    packed = pack_columns(docs, doc=named(id_col).cast("long")).withColumn(
        "version", xxhash64(text)
    )
    texts = packed.select(text.alias("text"), "doc", "version").filter(
        col("doc").isNotNull()
    )

    occurrences = stage(_find_candidate_passages(texts, settings.window), "passages")
    passages = stage(_deduplicate_passages(occurrences), "distinct-passages")
    matches = _match_reference(passages, settings).join(
        passages.select("passage", "digest"), "passage"
    )
    start = col("start")
    spans = (
        null_safe_join(occurrences, matches, ["digest"])
        .filter(col("earliest") < col("doc"))
        .withColumns({"start": start + col("first"), "end": start + col("end")})
    )
    deduplicated = with_kernel_columns(
        _with_spans(packed, spans, ["doc", "version"], keep_all=True),
        _remove_spans,
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string",
        text,
        col("spans"),
    )
    return unpack_columns(
        deduplicated, "n_words", "n_removed", "removed_spans", "kept_text"
    )


def _with_spans(
    texts: DataFrame, spans: DataFrame, join_keys: list[str], keep_all: bool
) -> DataFrame:
    """Join each text to its ``spans``, merging overlaps. ``keep_all`` keeps texts without spans."""
    distinct_spans = collect_set(struct("start", "end"))
    boundaries = spans.groupBy(*join_keys).agg(
        sort_array(distinct_spans["start"]).alias("starts"),
        sort_array(distinct_spans["end"]).alias("ends"),
    )

    def has_gap_before(index: Column) -> Column:
        """Check whether a start exceeds the previous end. Both arrays are sorted independently."""
        return coalesce(get("starts", index) > get("ends", index - 1), lit(True))

    merged = arrays_zip(
        F.filter("starts", lambda _, i: has_gap_before(i)),
        F.filter("ends", lambda _, i: has_gap_before(i + 1)),
    )
    spans_by_key = stage(
        boundaries.select(*join_keys, merged.cast(SPANS_TYPE).alias("spans")), "spans"
    )
    return join_sparse(
        texts, spans_by_key, join_keys, 32 * (size("spans") + 2), keep_all
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return the passages of each document whose windows share an anchor with another document."""
    extract_anchors = functools.partial(_extract_anchors, window)
    anchors = flat_map(
        texts.drop("version"),
        extract_anchors,
        "anchor long, doc long, start int, end int",
    )
    anchors = stage(anchors, "anchors")
    anchor_flags = anchors.groupBy("anchor").agg(
        (F.min("doc") < F.max("doc")).alias("shared")
    )
    candidate_spans = null_safe_join(
        anchors, anchor_flags.filter("shared"), ["anchor"], "semi"
    )
    candidate_texts = _with_spans(texts, candidate_spans, ["doc"], keep_all=False)
    passages = flat_map(
        candidate_texts.select("text", "spans", "doc", "version"),
        functools.partial(_extract_passages, window),
        "text string, n_words int, doc long, version long, start int",
    )
    return passages.withColumn("digest", sha256_digest("text"))


def _deduplicate_passages(occurrences: DataFrame) -> DataFrame:
    """Return distinct passages, each with an id and the first and last document containing it."""
    distinct = occurrences.groupBy("digest", "text", "n_words").agg(
        F.min("doc").alias("owner"), F.max("doc").alias("last_holder")
    )
    return distinct.withColumn("passage", monotonically_increasing_id())


def _match_reference(
    passages: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return the passage spans found in the reference, each with its earliest document."""
    source_links = stage(_find_candidate_sources(passages, settings.window), "sources")
    sizes = passages.select("passage", "n_words")
    reference = stage(
        sizes.join(
            source_links.select(col("source").alias("passage")), "passage", "semi"
        )
    )
    shards = with_bounded_shards(
        reference, ["passage"], "n_words", settings.shard_words
    )
    shards = stage(shards.drop("n_words"), "shards")
    automata = (
        passages.join(broadcast_if_small(shards, 32), "passage")
        .select("shard", "owner", "text")
        .repartition(parallelism(passages.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda table: _ReferenceShard.build(table, settings.window),
            "shard long, automaton binary",
        )
    )
    if shards.filter(col("shard") >= settings.broadcast_shards).isEmpty():
        return _match_all_shards(passages, automata)
    routes = source_links.join(
        shards.withColumnRenamed("passage", "source"), "source"
    ).drop("source")
    routes = stage(routes.join(sizes, "passage").distinct(), "routes")
    return _match_routed_shards(passages, automata, routes, settings)


def _find_candidate_sources(passages: DataFrame, window: int) -> DataFrame:
    """Link each ``passage`` to every ``source`` in which one of its windows may first occur."""
    runs = flat_map(
        passages.select("text", "passage", "owner"),
        functools.partial(_extract_anchored_windows, window),
        "anchor long, passage long, owner long, hashes array<long>",
    )
    runs = stage(runs, "windows")
    earliest_source = min_by("passage", "owner").alias("source")
    has_multiple_owners = F.min("owner") < F.max("owner")
    anchors = runs.groupBy("anchor").agg(
        max_by("passage", "owner").alias("passage"),
        earliest_source,
        has_multiple_owners.alias("recurs"),
        (count("*") > 2).alias("is_crowded"),
    )
    anchors = stage(anchors.filter("recurs"), "shared-anchors")

    frequent_anchors = broadcast_if_small(
        anchors.filter("is_crowded").select("anchor"), 32
    )
    windows = runs.join(frequent_anchors, "anchor", "semi").withColumn(
        "hash", explode("hashes")
    )
    sources_by_hash = (
        windows.groupBy("hash")
        .agg(earliest_source, has_multiple_owners.alias("recurs"))
        .filter("recurs")
    )
    window_links = null_safe_join(windows, sources_by_hash, ["hash"]).filter(
        col("passage") != col("source")
    )

    anchor_links = anchors.filter(~col("is_crowded"))
    self_links = passages.filter("owner < last_holder").withColumn(
        "source", col("passage")
    )
    links = (
        df.select("passage", "source")
        for df in (window_links, anchor_links, self_links)
    )
    return functools.reduce(DataFrame.union, links).distinct()


def _match_all_shards(passages: DataFrame, automata: DataFrame) -> DataFrame:
    shards = [_ReferenceShard.load(row.automaton) for row in automata.collect()]
    shards_broadcast = passages.sparkSession.sparkContext.broadcast(shards)

    def match_batch(texts: pa.Array, passage_ids: pa.Array) -> np.ndarray:
        words = Words(texts, CASE_SENSITIVE)
        matches = [
            shard.match(words, passage_ids.to_numpy())
            for shard in shards_broadcast.value
        ]
        return np.hstack([np.zeros((4, 0), np.int64), *matches])

    return flat_map(passages.select("text", "passage"), match_batch, _MATCH_SCHEMA)


def _match_routed_shards(
    passages: DataFrame,
    automata: DataFrame,
    routes: DataFrame,
    settings: SubstringDedupSettings,
) -> DataFrame:
    """Match each shard's passages in salt buckets (lanes), replicating its automaton to each."""
    words_per_task = routes.agg(F.sum("n_words")).first()[0] / parallelism(
        routes.sparkSession
    )
    lane_words = min(max(words_per_task, settings.shard_words), settings.lane_words)
    lane_counts = routes.groupBy("shard").agg(
        ceil(F.sum("n_words") / lane_words).alias("lanes")
    )
    lane_counts = broadcast_if_small(lane_counts, 32)
    salt = pmod(xxhash64("passage"), "lanes").alias("lane")
    routed = passages.join(broadcast_if_small(routes, 48), "passage").join(
        lane_counts, "shard"
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
    replicas = automata.join(lane_counts, "shard").select(
        "shard", all_salts, "automaton"
    )

    def match_group(passage_table: pa.Table, automaton_table: pa.Table) -> pa.Table:
        shard = _ReferenceShard.load(automaton_table["automaton"][0].as_py())
        chunks = slice_by_bytes(
            [passage_table[name].combine_chunks() for name in ("text", "passage")]
        )
        matches = [
            shard.match(Words(texts, CASE_SENSITIVE), ids.to_numpy())
            for texts, ids in chunks
        ]
        return pa.table(
            list(np.hstack(matches)), ["passage", "first", "end", "earliest"]
        )

    by_lane = routed.select("shard", salt, "passage", "text").groupBy("shard", "lane")
    return by_lane.cogroup(replicas.groupBy("shard", "lane")).applyInArrow(
        match_group, _MATCH_SCHEMA
    )


@dataclass(frozen=True)
class _ReferenceShard:
    """A suffix automaton over one shard of reference passages, inserted in ``owners`` order."""

    automaton: SuffixAutomaton
    owners: np.ndarray
    window: int

    @classmethod
    def build(cls, table: pa.Table, window: int) -> pa.Table:
        table = table.sort_by("owner")
        automaton = SuffixAutomaton.of(
            Words(table["text"].combine_chunks(), CASE_SENSITIVE)
        )
        serialized = pickle.dumps(cls(automaton, table["owner"].to_numpy(), window))
        return pa.table(
            {"shard": table["shard"][:1], "automaton": [zlib.compress(serialized, 1)]}
        )

    @staticmethod
    def load(compressed: bytes) -> _ReferenceShard:
        return pickle.loads(zlib.decompress(compressed))

    def match(self, words: Words, passages: np.ndarray) -> np.ndarray:
        """Return ``_MATCH_SCHEMA`` columns: runs of matches with the same earliest document."""
        states, lengths = self.automaton.match(words, self.window)
        ends = np.flatnonzero(lengths >= self.window)
        window_states = self.automaton.suffix_states(self.window)[states[ends]]
        earliest_docs = self.owners[self.automaton.first_text[window_states]]
        earliest_docs, rows, run_starts, run_ends = _runs(
            words, ends + 1 - self.window, earliest_docs, self.window
        )
        return np.stack([passages[rows], run_starts, run_ends, earliest_docs])


def _runs(words: Words, starts: np.ndarray, values: np.ndarray, window: int) -> tuple:
    """Merge adjacent windows with equal values and return each run's value, row, start and end."""
    rows, positions = words.locate(starts)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (
        (np.diff(positions) != 1)
        | (rows[1:] != rows[:-1])
        | (values[1:] != values[:-1])
    )
    run_offsets = np.flatnonzero(is_run_start)
    n_windows = np.diff(run_offsets, append=len(starts))
    return (
        values[run_offsets],
        rows[run_offsets],
        positions[run_offsets],
        positions[run_offsets] + n_windows + window - 1,
    )


def _find_anchor_runs(words: Words, hashes: np.ndarray, window: int) -> tuple:
    ngram_size = max(1, round(window * ANCHOR_FRACTION))
    min_hashes = sliding_reduce(
        sliding_reduce(hashes, ngram_size, hash_pair),
        window - ngram_size + 1,
        np.minimum,
    )
    starts = words.window_starts(window)
    return _runs(words, starts, min_hashes[starts].view(np.int64), window)


def _extract_anchors(window: int, texts: pa.Array, docs: pa.Array) -> tuple:
    words = Words(texts, CASE_SENSITIVE)
    anchors, rows, run_starts, run_ends = _find_anchor_runs(
        words, words.hashes(), window
    )
    return anchors, docs.take(rows), run_starts, run_ends


def _extract_anchored_windows(
    window: int, texts: pa.Array, passages: pa.Array, owners: pa.Array
) -> tuple:
    words = Words(texts, CASE_SENSITIVE)
    hashes = words.hashes()
    anchors, rows, run_starts, run_ends = _find_anchor_runs(words, hashes, window)
    window_hashes = sliding_reduce(hashes, window, hash_pair)[
        words.window_starts(window)
    ].view(np.int64)
    hashes_by_run = pa.LargeListArray.from_arrays(
        lengths_to_offsets(run_ends - run_starts - window + 1), window_hashes
    )
    return anchors, passages.take(rows), owners.take(rows), hashes_by_run


def _extract_passages(
    window: int,
    texts: pa.Array,
    spans: pa.ListArray,
    docs: pa.Array,
    versions: pa.Array,
) -> tuple:
    words = Words(texts, CASE_SENSITIVE)
    starts, ends = words.runs(words.cover_spans(spans))
    n_chunks = np.maximum((ends - starts - window) // WINDOWS_PER_PASSAGE + 1, 0)
    starts = np.repeat(starts, n_chunks) + WINDOWS_PER_PASSAGE * concat_ranges(
        0, n_chunks
    )
    counts = np.minimum(
        np.repeat(ends, n_chunks) - starts, WINDOWS_PER_PASSAGE + window - 1
    )
    rows, positions = words.locate(starts)
    passages = words.join(concat_ranges(starts, counts), counts)
    return passages, counts, docs.take(rows), versions.take(rows), positions


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> tuple:
    words = Words(texts, CASE_SENSITIVE)
    is_removed = words.cover_spans(spans)
    n_removed = row_sums(is_removed, words.bounds)
    return words.counts, n_removed, words.spans(is_removed), words.without(is_removed)
