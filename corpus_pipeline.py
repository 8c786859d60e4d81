"""Pipeline that converts raw documents into token files for training.

Each stage consumes the full output of the previous stage. All but the last preserve the document
schema; the last returns one row per document in the token files.

    spark-submit corpus_pipeline.py TABLES TOKENS
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from streamtally.llm.decontamination import decontaminate
from streamtally.llm.frames import pack_columns, unpack_columns
from streamtally.llm.language import LanguageIdentifier
from streamtally.llm.mixing import assign_cyclic_weights, mix_sources
from streamtally.llm.plans import SOURCE_WEIGHTS, export_tokens, read_corpus_table
from streamtally.llm.simhash import SimHashSettings, drop_near_duplicates
from streamtally.session import get_session, stage

# Config key for a new token output directory. Defaults to the shared directory if unset.
TOKEN_DIR_CONFIG_KEY = "spark.streamtally.tokenFolder"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on labelled documents and drop documents matching no language.

    Documents whose text is null or has no letters are dropped; a missing label alone is allowed.
    """
    predictions = LanguageIdentifier.fit(docs).identify(
        pack_columns(docs, text=col("text"))
    )
    return unpack_columns(predictions.filter(~col("rejected")))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the first per group."""
    return drop_near_duplicates(docs, SimHashSettings(shingle=3, max_distance=2))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove any benchmark passages from the rest."""
    return decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), length="n_chars"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target weight. Upsampled rows keep their id."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids for every row, including duplicates, and return a summary of the output."""
    return export_tokens(docs, spark.conf.get(TOKEN_DIR_CONFIG_KEY, None))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", remove_benchmark_text),
    ("source_mixing", mix_to_weights),
    ("token_output", write_token_files),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("tokens", help="a new folder for the token files")
    args = parser.parse_args()
    result_df = run_pipeline(
        get_session(settings={TOKEN_DIR_CONFIG_KEY: args.tokens}), args.tables
    )
    n_docs, n_tokens = result_df.agg(count("*"), F.sum("n_tokens")).first()
    print(f"Wrote {n_tokens or 0} tokens of {n_docs} documents to {args.tokens}.")


if __name__ == "__main__":
    main()
