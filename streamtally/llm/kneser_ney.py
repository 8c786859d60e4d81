"""Character-level interpolated Kneser-Ney models (Chen and Goodman, 1998).

    P(c | context) = weight(context + c) + backoff(context) * P(c | shorter context)

Spark counts the n-grams of all texts and derives the lower-order continuation counts. The fitted
models are bounded in size and stored as sorted arrays of 64-bit hashes.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    left,
    length,
    lit,
    log2,
    octet_length,
    right,
    sequence,
    substr,
)

from streamtally.llm.arrays import (
    lengths_to_offsets,
    hash_pair,
    row_sums,
    sliding_reduce,
)
from streamtally.llm.frames import broadcast_if_small
from streamtally.llm.tasks import prepare_workers, slice_by_bytes
from streamtally.session import stage

# Unigrams back off to a uniform distribution. Unicode has about this many letters.
ALPHABET_SIZE = 1 << 17
# A task merges its buffered counts above this size, and flushes them if more than half remain.
MAX_PENDING_COUNTS = 500_000

_SPACE = ord(" ")


class CharNgrams:
    """Dictionary-encoded character n-grams for a batch of texts.

    Letters are lower-cased, runs of non-letters collapse to one space, and each text ends in a
    space. Text ``i`` has ``lengths[i]`` characters, and ``indices[bounds[i]:bounds[i + 1]]``
    selects its n-grams from the rows of ``distinct``. A null text has no characters.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        padded = [f"{' ' * order}{text or ''} " for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        symbols, is_letter = _build_alphabet()
        self.has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])

        codes = symbols[code_points]
        is_target = (codes != _SPACE) | (np.roll(codes, 1) != _SPACE)
        keep_mask = is_target.copy()
        keep_mask[offsets[:-1, None] + np.arange(order)] = True
        self.lengths = row_sums(is_target, offsets)
        self.bounds = lengths_to_offsets(self.lengths)

        codes = codes[keep_mask]
        starts = np.flatnonzero(is_target[keep_mask]) - (order - 1)
        hashes = sliding_reduce(codes.astype(np.uint64), order, hash_pair)[starts]
        encoded = pa.array(hashes).dictionary_encode()
        self.indices = encoded.indices.to_numpy().astype(np.intp)
        distinct_starts = np.zeros(len(encoded.dictionary), np.intp)
        distinct_starts[self.indices] = starts
        self.distinct = codes[distinct_starts[:, None] + np.arange(order)]

    def counts(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct n-grams as strings, along with their counts."""
        strings = self.distinct.view(f"U{self.distinct.shape[1]}").ravel()
        return pa.array(strings.tolist(), pa.string()), np.bincount(self.indices)

    def mean(self, ngram_values: np.ndarray) -> np.ndarray:
        """Given one value per distinct n-gram, return each text's mean (0 for an empty text)."""
        sums = row_sums(ngram_values[self.indices], self.bounds, np.float64)
        return sums / np.maximum(self.lengths, 1)


@dataclass(frozen=True)
class HashArray:
    """A lookup table keyed by 64-bit hashes in ascending order."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, hashes: np.ndarray, values: np.ndarray) -> HashArray:
        """Build a lookup table by summing ``values`` per hash."""
        distinct, inverse = np.unique(hashes, return_inverse=True)
        return cls(distinct, np.bincount(inverse, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is missing."""
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0.0)


@dataclass(frozen=True)
class CharNgramModel:
    """A model storing the weight of each n-gram and the total weight per context (``spent``).

    A context's remaining probability mass is its back-off weight, so probabilities still sum to
    one after pruning.
    """

    weights: HashArray
    spent: HashArray

    @classmethod
    def of(cls, ngrams: list[str], weights: np.ndarray, order: int) -> CharNgramModel:
        """Build a model from weighted n-grams of up to ``order`` characters."""
        padded = np.array([ngram.rjust(order, "\0") for ngram in ngrams], f"U{order}")
        codes = padded.view(np.uint32).reshape(-1, order)
        return cls(
            HashArray.summing(_hash_rows(codes), weights),
            HashArray.summing(_hash_rows(codes[:, :-1]), weights),
        )


def compute_surprisals(
    models: Iterable[CharNgramModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """For each model, yield the surprisal in bits of the last character of each n-gram."""
    # Lookups are much faster when the hashes are sorted and deduplicated.
    hashes_by_order = [
        [
            np.unique(_hash_rows(ngrams[:, -n:end]), return_inverse=True)
            for end in (None, -1)
        ]
        for n in range(1, ngrams.shape[1] + 1)
    ]
    for model in models:
        probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for (suffixes, suffix_indices), (contexts, context_indices) in hashes_by_order:
            backoff = 1 - model.spent.get(contexts)[context_indices]
            probability = (
                model.weights.get(suffixes)[suffix_indices] + backoff * probability
            )
        yield -np.log2(probability)


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count the n-grams in ``text`` per language, returning ``lang``, ``gram`` and count ``n``."""
    prepare_workers(docs.sparkSession)

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for texts, langs in (
            chunk for batch in batches for chunk in slice_by_bytes(batch.columns)
        ):
            for lang in langs.unique():
                ngrams, n = CharNgrams(
                    texts.filter(pc.equal(langs, lang)), order
                ).counts()
                pending.append(
                    pa.table({"lang": pa.repeat(lang, len(n)), "gram": ngrams, "n": n})
                )
            if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                pending = [merge_counts(pending)]
                if 2 * len(pending[0]) > MAX_PENDING_COUNTS:
                    yield from pending.pop().to_batches()
        if pending:
            yield from merge_counts(pending).to_batches()

    partial_counts = docs.select("text", "lang").mapInArrow(
        count_partition, "lang string, gram string, n long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_ngram_models(
    counts: DataFrame, order: int, max_ngrams: int
) -> dict[str, CharNgramModel]:
    """Fit one model per language from the output of ``count_ngrams``.

    The budget of ``max_ngrams`` n-grams is split evenly across languages. If a language exceeds
    its budget, its rarest n-grams are pruned and their weight moves to the back-off.
    """
    ngram, n = col("gram"), col("n")
    lengths = explode(sequence(lit(1), lit(order)))
    suffixes = counts.withColumn("length", lengths).filter(col("length") > 1)
    extensions = suffixes.select(
        "lang", right(ngram, "length").alias("gram")
    ).distinct()
    continuations = extensions.groupBy("lang", substr(ngram, lit(2))).count()
    context_window = Window.partitionBy("lang", left(ngram, length(ngram) - 1))
    ngrams = counts.union(continuations).withColumns(
        {
            "total": F.sum(n).over(context_window),
            "length": length(ngram),
            "tier": floor(4 * log2(n)),
        }
    )
    ngrams = stage(ngrams, "character-grams")

    tiers = ngrams.groupBy("lang", "tier").count()
    running_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("tier"))
    )
    lang_budget = max_ngrams / ngrams.agg(count_distinct("lang")).scalar()
    retained_tiers = tiers.withColumn("count", running_count).filter(
        col("count") <= lang_budget
    )
    # Ney's discount estimate, with one singleton and one doubleton added so it is never 0 or 1.
    n1 = count_if(n == 1) + 1
    n2 = count_if(n == 2) + 1
    discounts = ngrams.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    weight = ((n - col("discount")) / col("total")).alias("weight")
    lowest_tiers = retained_tiers.groupBy("lang").agg(
        F.min("tier").alias("lowest_tier")
    )
    params = stage(discounts.join(lowest_tiers, "lang"), "discounts")
    params = broadcast_if_small(params, octet_length("lang") + 48)
    retained = ngrams.join(params, ["lang", "length"]).filter(
        col("tier") >= col("lowest_tier")
    )

    table = retained.select("lang", "gram", weight).toArrow().sort_by("gram")
    models = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.equal(table["lang"], lang))
        models[lang] = CharNgramModel.of(
            lang_table["gram"].to_pylist(), lang_table["weight"].to_numpy(), order
        )
    return models


def _hash_rows(codes: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash."""
    return functools.reduce(hash_pair, codes.T, np.zeros(len(codes), np.uint64))


@functools.cache
def _build_alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for each code point's normalised symbol and whether it is a letter."""
    symbols = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    is_letter = np.zeros(len(symbols), bool)
    for character in filter(str.isprintable, map(chr, range(len(symbols)))):
        if unicodedata.category(character)[0] in "LM":
            symbols[ord(character)] = ord(character.lower()[0])
            is_letter[ord(character)] = character.isalpha()
    return symbols, is_letter
