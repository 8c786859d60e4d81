"""Sample sources to match target weights using pivotal rounding (Deville and Tillé, 1998).

With a sampling rate of 1.4, every document in a source is included once, and a second time with
probability 0.4. Independent Bernoulli draws would deviate from the target, so pivotal rounding
pairs two undecided documents and randomly transfers probability mass, weighted by word count,
until one probability reaches 0 or 1. This preserves each document's inclusion probability and the
pair's expected word count. The remaining undecided document is paired with the next, first within
a small group and then up a reduction tree, so each source ends within one document of its target.
Only DataFrame functions are used.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from streamtally.functions.columns import let, named, evaluate_once
from streamtally.llm.frames import (
    broadcast_if_small,
    pack_columns,
    uniform,
    unpack_columns,
)
from streamtally.operators.joins import null_safe_join
from streamtally.operators.sequences import assign_sequence
from streamtally.operators.series import RunningAggregate, Series
from streamtally.session import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DOCUMENT_KEY_COLUMNS = ("doc_id", "source", "text_hash")


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    ``share`` is the target size of the mix as a multiple of the corpus word count, and
    ``max_repeats`` caps each source's sampling rate. ``fan_in`` is the average number of documents
    per node of the reduction tree.
    """

    share: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0
    fan_in: int = 64
    doc_id: str = "doc_id"
    source: str = "source"
    text: str = "text"

    def __post_init__(self) -> None:
        if self.fan_in < 2 or self.share < 0 or self.max_repeats < 0:
            raise ValueError(
                "fan_in must be 2 or more; share and max_repeats cannot be negative."
            )

    def identity(self) -> dict[str, Column]:
        """Return the key columns that identify a document, by name."""
        values = named(self.doc_id), named(self.source), xxhash64(named(self.text))
        return dict(zip(_DOCUMENT_KEY_COLUMNS, values, strict=True))


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in ascending order, nulls last."""
    sources = stage(docs.select(named(source).alias("source")).distinct(), "sources")
    flagged = sources.withColumn("is_null", isnull("source"))
    numbered = assign_sequence(flagged, ["is_null", "source"], "place")
    weight = get(
        lit([float(w) for w in cycle]), (col("place") % len(cycle)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the number of copies of each document, given a ``weight`` per ``source``.

    Returns ``doc_id``, ``source``, ``text_hash``, ``size`` (words), ``n_rows``, ``source_size``,
    ``target`` (the source's target word count) and ``copies``. The result is deterministic for the
    same data and seed, regardless of partitioning and task retries.

    Null is a valid source and a valid id. Sources without a positive weight are excluded from the
    mix. Null and empty texts have size 0 and are sampled at their source's rate; a source with no
    words has a target of 0. Long texts are never split. Rows with the same id, source and text
    count as one document of ``n_rows`` rows, each included ``copies`` times. Empty input produces
    empty output, and other columns are not read.
    """
    size = coalesce(regexp_count(named(settings.text), lit(WORD_PATTERN)), lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(*settings.identity().values(), size).toDF(
        *_DOCUMENT_KEY_COLUMNS, "size"
    )
    unique_docs = stage(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("n_rows")), "sizes"
    )
    sources = stage(compute_source_targets(unique_docs, weights, settings), "targets")
    max_source_docs = sources.agg(F.max("n_docs")).first()[0] or 1
    name_bytes = coalesce(octet_length(col("source").cast("string")), lit(0))
    sources = broadcast_if_small(sources, name_bytes + 64)

    rate = col("rate")
    candidates = null_safe_join(unique_docs, sources, ["source"]).select(
        "source",
        xxhash64(*_DOCUMENT_KEY_COLUMNS, lit(settings.seed)).alias("ticket"),
        struct("doc_id", "text_hash", "size", "n_rows", "source_size", "target").alias(
            "doc"
        ),
        (greatest("size", lit(1)) * col("n_rows")).cast("double").alias("room"),
        (rate - floor(rate)).alias("chance"),
        floor(rate).alias("copies"),
    )
    return _apply_dependent_rounding(
        candidates, max_source_docs, settings.fan_in
    ).select("source", "doc.*", "copies")


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mix`` specifies."""
    sampled = (
        plan_mix(docs, weights, settings)
        .filter(col("copies") > 0)
        .select(*_DOCUMENT_KEY_COLUMNS, "copies")
    )
    joined = null_safe_join(
        pack_columns(docs, **settings.identity()), sampled, _DOCUMENT_KEY_COLUMNS
    )
    return unpack_columns(
        joined.withColumn("copy", explode(sequence(lit(1), "copies")))
    )


def compute_source_targets(
    unique_docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap.

    Uses water-filling: sources reach their caps in order of words per unit weight. Each source
    gives a candidate level (words per unit weight for the uncapped sources), assuming that all
    earlier sources are capped. The highest candidate is the correct level.
    """
    word_count = F.sum(col("size") * col("n_rows")).alias("source_size")
    sizes = unique_docs.groupBy("source").agg(word_count, count("*").alias("n_docs"))
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    size = col("source_size")
    weight = col("weight")
    limit = when(weight > 0, size * float(settings.max_repeats)).otherwise(0.0)
    sources = stage(null_safe_join(sizes, weights, ["source"], "left"), "sources")

    weighted = sources.filter(weight > 0).withColumn("fills_at", size / weight)
    sums = {
        "full": RunningAggregate.sum(limit),
        "open_weight": RunningAggregate.sum("weight", backward=True),
    }
    running_totals = (
        Series.of(weighted, [], ["fills_at", "source"]).with_running(sums).to_frame()
    )
    budget = sources.agg(F.sum(size) * float(settings.share)).scalar()
    levels = running_totals.select(
        ((budget - (col("full") - limit)) / col("open_weight")).alias("at")
    )
    target = least(limit, greatest(levels.agg(F.max("at")).scalar() * weight, lit(0.0)))
    rate = when(size > 0, least(col("target") / size, lit(float(settings.max_repeats))))
    return sources.withColumn("target", target).withColumn("rate", rate.otherwise(0.0))


def _apply_dependent_rounding(
    candidates: DataFrame, max_source_docs: int, fan_in: int
) -> DataFrame:
    """Round each ``chance`` to 0 or 1 and add it to ``copies``.

    ``max_source_docs`` is an upper bound on the number of rows per source.
    """
    decided, n_nodes = [], max_source_docs
    while n_nodes > 1:
        n_nodes = math.ceil(n_nodes / fan_in)
        level = stage(_round_tree_level(candidates, n_nodes), "pivotal-level")
        decided.append(level.filter(col("chance").isNull()))
        candidates = level.filter(col("chance").isNotNull())
    is_selected = uniform("ticket", lit("root")) < col("chance")
    root_level = candidates.withColumn(
        "copies", col("copies") + is_selected.cast("long")
    )
    return functools.reduce(DataFrame.unionByName, decided, root_level)


def _round_tree_level(candidates: DataFrame, n_nodes: int) -> DataFrame:
    """Hash each source's candidates into nodes and round all but one per node.

    Rounded rows have a null ``chance``. Documents with no words are grouped separately.
    """
    node = pmod(xxhash64("ticket", lit(n_nodes)), lit(n_nodes))
    members = sort_array(collect_list(struct(*candidates.drop("source").columns)))
    nodes = candidates.groupBy("source", col("doc.size") == 0, node).agg(
        members.alias("members")
    )

    def to_sampling_unit(member: Column, index: Column) -> Column:
        return struct(
            index.alias("at"),
            member["room"].alias("room"),
            (member["chance"] * member["room"]).alias("mass"),
            uniform(member["ticket"], lit("duel"), lit(n_nodes)).alias("draw"),
        )

    def round_node(units: Column) -> Column:
        initial_state = struct(
            units[0].alias("open"), array().cast("array<int>").alias("winners")
        )
        return aggregate(F.slice(units, 2, F.size(units)), initial_state, _pivotal_step)

    def apply_result(member: Column, index: Column) -> Column:
        undecided = col("result.open")
        probability = when(undecided["at"] == index, undecided["mass"] / member["room"])
        copies = member["copies"] + array_contains("result.winners", index).cast("long")
        return member.withField("chance", probability).withField("copies", copies)

    rounded = nodes.withColumn(
        "result", evaluate_once(let(transform("members", to_sampling_unit), round_node))
    )
    return rounded.select("source", inline(transform("members", apply_result)))


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Run one pivotal step: assign a pair's combined mass to one of the two, up to its capacity."""
    current = state["open"]
    total_mass = current["mass"] + challenger["mass"]
    max_mass = least(total_mass, current["room"])
    min_mass = greatest(total_mass - challenger["room"], lit(0.0))
    current_gains_mass = (
        challenger["draw"] * (max_mass - min_mass) < current["mass"] - min_mass
    )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        rounded_up = struct(
            donor.withField("mass", total_mass - recipient["room"]).alias("open"),
            array_append(state["winners"], recipient["at"]).alias("winners"),
        )
        rounded_down = state.withField("open", recipient.withField("mass", total_mass))
        return when(total_mass >= recipient["room"], rounded_up).otherwise(rounded_down)

    return when(current_gains_mass, transfer_mass(current, challenger)).otherwise(
        transfer_mass(challenger, current)
    )
