"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from tests.frames import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "pu", "ta", "hi", "we"],
    "bb": ["sch", "ung", "ber", "keit", "zü", "ein", "ach", "st"],
    "cc": ["eau", "que", "é", "oi", "ment", "le", "ç", "aux"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "12 345 !?",
    "ÉCOLE école İ ß 漢字 🙂 no break em é ́x",
    "nul\x00byte \x1c\x85 <|endoftext|> it's",
    "  padded\tand\nbroken  ",
    "x" * 70_000,
]


def generate_text(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_texts_df(spark, rows):
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df, *columns):
    """Add columns that clash with an operator's output or temporary columns, plus one to escape."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*columns, "row", "a.b`c"))
    )


def write_dataset(data_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples, sorted so the order is independent of the query plan."""
    return sorted(
        (tuple(row[name] for name in columns) for row in collect_dicts(df)), key=repr
    )
