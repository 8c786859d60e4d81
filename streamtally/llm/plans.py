"""Predefined ``plan(spark, data_dir)`` jobs over a directory of Parquet corpus tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Each job runs one operator
over a whole table and returns per-row results, with long outputs reduced to checksums.
"""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    explode,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sequence,
    sha2,
    size,
    struct,
    trim,
)

from streamtally.llm.decontamination import find_contamination
from streamtally.llm.language import LanguageIdentifier
from streamtally.llm.maxscore import quantize_embedding, top_k_search
from streamtally.llm.mixing import assign_cyclic_weights, plan_mix
from streamtally.llm.sharding import Topology, write_shards
from streamtally.llm.simhash import find_near_duplicate_groups
from streamtally.llm.substrings import remove_duplicate_substrings
from streamtally.llm.token_files import read_tokens, write_tokens
from streamtally.llm.tokenizing import TokenizerSpec
from streamtally.llm.urls import ALLOW, BLOCK, classify_urls, contains_any_term
from streamtally.session import scratch_path
from streamtally.sources.tables import table_path

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# Words that label a page as gambling, drug, adult or other spam.
SPAM_TERMS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
)

logger = logging.getLogger(__name__)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def export_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and return a summary row for each document in them.

    ``path`` defaults to a new location in the shared scratch directory, and ``tokenizer_dir`` to
    the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    tokenizer_root = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    path = path or scratch_path(spark, "tokens")
    tokenizer = TokenizerSpec.from_file(tokenizer_root / TOKENIZER_FILE, by_word=True)
    write_tokens(docs, path, tokenizer, END_OF_DOCUMENT)
    logger.info("The token files are in %s.", path)
    return read_tokens(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2 and 3."""
    docs = read_corpus_table(spark, data_dir)
    mix = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    mix = mix.withColumn("row", explode(sequence(lit(1), "n_rows")))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 20% marked ``held_out`` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", held_out)
    predictions = LanguageIdentifier.fit(docs.filter(~col("held_out"))).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its path template's spam rate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    labels = pages.select(
        "url", contains_any_term(col("html"), SPAM_TERMS).alias("is_bad")
    )
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    return classify_urls(pages.select("page_id", "url"), labels, rules).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every hundredth embedding.

    Embeddings are quantized in steps of 1/1024.
    """
    terms = quantize_embedding(col("embedding"), 1024).alias("terms")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", terms)
    return top_k_search(vectors, vectors.filter(col("vec_id") % 100 == 0), k=10)


def document_tokens(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write token files and return each document's location and a checksum of its stored ids."""
    return export_tokens(read_corpus_table(spark, data_dir), path)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document and checksum the remaining text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    normalized = regexp_replace(
        "kept_text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )
    checksum = sha2(coalesce(trim(normalized), lit("")), 256).alias("kept_sha256")
    return remove_duplicate_substrings(docs).select(
        "doc_id", "n_words", "n_removed", checksum
    )


def document_shards(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write 24 shards and return each document's placement, plus its shard if a 25th were added."""
    topology = Topology.even(regions=2, racks=3, shards=4)
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return write_shards(docs, path or scratch_path(spark, "shards"), topology).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        topology.grown("region-0", "rack-0")
        .place(col("doc_id"))["shard"]
        .alias("grown_shard"),
        "region",
        "rack",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest document id in its connected component.

    Documents are linked if their fingerprints are within Hamming distance 2.
    """
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))
