"""Classify URLs using explicit rules and a tree of path templates learned from labelled pages.

Each host has a tree with one level per path segment. Segments that vary from page to page become
wildcards. Sibling branches with statistically similar labels are merged, which pools their
label counts for the levels below. A template is blocked if its *purity*, the bad-page rate
smoothed towards that of its parent, is high. Only DataFrame functions are used, and a host's URLs
are only ever aggregated, never collected.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    format_string,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    startswith,
    struct,
    to_json,
    translate,
    try_divide,
    when,
)

from streamtally.functions.columns import named
from streamtally.functions.text import null_to_empty
from streamtally.llm.frames import broadcast_if_small, pack_columns, unpack_columns
from streamtally.operators.joins import null_safe_join
from streamtally.session import stage

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

# Page-specific parts of a path: long hexadecimal ids (including UUIDs) and numbers.
_VARIABLE_PATTERN = (
    r"(?<![0-9A-Za-z])[0-9A-Fa-f][0-9A-Fa-f-]{15,63}(?![0-9A-Za-z])|[0-9]+"
)
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building the template tree and blocking templates at or above ``block_purity``.

    A segment with fewer than ``min_support`` URLs becomes a wildcard. Branches whose bad-page rate
    is within ``significance`` standard errors of their parent's are merged; the others merge only
    with siblings in the same rate bucket, out of ``bands`` equal-width buckets. The parent's purity
    is a prior weighted as ``smoothing`` labelled pages. All segments deeper than ``max_depth``
    collapse into one wildcard.
    """

    min_support: int = 5
    significance: float = 2.58
    bands: int = 5
    smoothing: float = 2.0
    block_purity: float = 0.8
    max_depth: int = 6


def extract_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` that follow the first ``://``.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(null_to_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def contains_any_term(text: Column, terms: Sequence[str]) -> Column:
    """Check for a case-insensitive, whole-word match of any term. Useful as a cheap label."""
    return text.rlike(rf"(?i)\b(?:{'|'.join(map(re.escape, terms))})\b")


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches by path prefix on its host and
    all subdomains. The longest rule takes precedence; ties prefer the longer host, then block over
    allow. If no rule matches, the template determines the verdict. ``labels`` has the ``url`` and
    ``is_bad`` of a representative sample of pages; without any labels, no template is blocked.

    Null and malformed URLs are grouped under the empty host. URLs are never truncated. Rows with
    the same host and path count once, as bad if most of their labels are, and get the same result.
    Null labels and rules with a null field are ignored. Empty ``pages`` returns an empty DataFrame.
    """
    labelled = labels.select("url", col("is_bad").cast("int").alias("label"))
    all_urls = pages.select(named(url_col).alias("url")).unionByName(
        labelled, allowMissingColumns=True
    )
    url_counts = (
        all_urls.withColumns(extract_host_and_path(col("url")))
        .groupBy("host", "path")
        .agg(
            lit(1).alias("n_urls"),
            (count("label") > 0).cast("int").alias("n_labelled"),
            when(avg("label") > 0.5, 1).otherwise(0).alias("n_bad"),
        )
    )
    shape = _generalize_path(col("path"), settings.max_depth).alias("shape")
    templates = build_url_templates(_sum_counts(url_counts, "host", shape), settings)
    host_rules = stage(_rules_by_host(templates, rules), "host-rules")

    key_bytes = octet_length("host") + 64
    template_bytes = key_bytes + octet_length(concat("shape", "template"))
    rule_bytes = key_bytes + octet_length(to_json("rules"))
    enriched = (
        pack_columns(pages, **extract_host_and_path(named(url_col)))
        .withColumn("shape", shape)
        .join(broadcast_if_small(templates, template_bytes), ["host", "shape"], "left")
        .join(broadcast_if_small(host_rules, rule_bytes), "host", "left")
        .withColumn(
            "best", array_max(F.filter("rules", lambda r: startswith("path", r.path)))
        )
    )
    template_verdict = when(col("purity") >= settings.block_purity, BLOCK).otherwise(
        ALLOW
    )
    classified = enriched.withColumns(
        {
            "rule": concat("best.host", "best.path"),
            "verdict": coalesce("best.verdict", template_verdict),
        }
    )
    return unpack_columns(
        classified, "host", "path", "rule", "verdict", "template", "purity"
    )


def build_url_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Compute ``template`` and ``purity`` per ``host`` and path ``shape``, level by level."""
    segments = F.filter(split("shape", "/"), lambda segment: segment != "")
    shapes = stage(shapes.withColumn("segments", segments), "path-shapes")
    global_bad_rate = try_divide(F.sum("n_bad"), F.sum("n_labelled"))
    depth, prior = shapes.agg(F.max(size("segments")), global_bad_rate).first()
    # Cap the prior so that a high global bad-page rate cannot block an unlabelled host.
    purity = _smoothed_purity(lit(min(prior or 0.0, 0.5)), settings)
    hosts = _sum_counts(shapes, "host").select("host", _node_struct(lit(""), purity))
    shapes = stage(null_safe_join(shapes, hosts, ["host"]), "path-templates")
    for level in range(depth or 0):
        shapes = stage(_expand_tree_level(shapes, level, settings), "path-templates")
    return shapes.select("host", "shape", "node.template", "node.purity")


def _expand_tree_level(
    shapes: DataFrame, level: int, settings: TemplateSettings
) -> DataFrame:
    """Assign each shape to a child of its ``node``, including paths that end at this level."""
    segment = col("segment")
    support = col("n_urls")
    shapes = shapes.withColumn("segment", get("segments", level))
    kind = when(segment.isNull(), "end").when(support < settings.min_support, WILDCARD)
    branches = _sum_counts(shapes, "host", "node", "segment").withColumns(
        {"kind": kind.otherwise("named"), "band": _purity_bucket(settings)}
    )

    group_keys = ["host", "node", "kind", "band"]
    merged_name = format_string("{%s +%d}", F.min(segment), count("*") - 1)
    name = when(col("kind") == WILDCARD, WILDCARD).when(count("*") > 1, merged_name)
    children = branches.groupBy(*group_keys).agg(
        name.otherwise(F.min(segment)).alias("name"),
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS),
    )
    template = concat_ws("/", "node.template", "name")
    # Avoid double-counting labels when a child has all of its parent's labels.
    is_proper_subset = col("n_labelled") < col("node.n_labelled")
    parent_purity = col("node.purity")
    purity = when(
        is_proper_subset, _smoothed_purity(parent_purity, settings)
    ).otherwise(parent_purity)
    child = _node_struct(template, purity).alias("child")
    transitions = null_safe_join(
        branches.select(*group_keys, "segment"),
        children.select(*group_keys, child),
        group_keys,
    )
    with_child = null_safe_join(
        shapes, transitions.drop("kind", "band"), ["host", "node", "segment"]
    )
    return with_child.withColumn("node", col("child")).drop("child", "segment")


def _purity_bucket(settings: TemplateSettings) -> Column:
    """Bucket a branch's bad-page rate if it differs significantly from its parent's, else null."""
    n = col("n_labelled")
    n_bad = col("n_bad")
    parent_n = col("node.n_labelled")
    parent_rate = try_divide("node.n_bad", parent_n)
    variance = (
        n * parent_rate * (1 - parent_rate) * try_divide(parent_n - n, parent_n - 1)
    )
    is_significant = (n < parent_n) & (
        F.abs(n_bad - n * parent_rate) > settings.significance * sqrt(variance)
    )
    bucket = floor(try_divide(n_bad * settings.bands, n))
    return when(is_significant, least(bucket, lit(settings.bands - 1)))


def _smoothed_purity(prior: Column, settings: TemplateSettings) -> Column:
    smoothing = settings.smoothing
    return (col("n_bad") + smoothing * prior) / (col("n_labelled") + smoothing)


def _node_struct(template: Column, purity: Column) -> Column:
    fields = template.alias("template"), "n_labelled", "n_bad", purity.alias("purity")
    return struct(*fields).alias("node")


def _generalize_path(path: Column, max_depth: int) -> Column:
    generalized = regexp_replace(path, _VARIABLE_PATTERN, WILDCARD)
    return regexp_replace(
        generalized, f"(?s)^((?:/++[^/]++){{{max_depth}}})/++.+", "$1/**"
    )


def _sum_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect ``rules`` for each host and its parent domains. The max struct takes precedence."""
    rules = rules.select("host", "path", "verdict").dropna()
    domain_depth = size(split("host", r"\."))
    max_depth = least(domain_depth, lit(rules.agg(F.max(domain_depth)).first()[0] or 1))
    suffix_depth = explode(sequence(lit(1), max_depth))
    domains = hosts.select("host").distinct().withColumn("n", suffix_depth)
    domains = domains.withColumn("domain", expr("substring_index(host, '.', -n)"))
    rule = struct(
        length(concat("host", "path")).alias("length"),
        length("host").alias("host_length"),
        *("verdict", "host", "path"),
    )
    rules_by_domain = rules.select(col("host").alias("domain"), rule.alias("rule"))
    matching_rules = domains.join(rules_by_domain, "domain")
    return matching_rules.groupBy("host").agg(collect_set("rule").alias("rules"))
