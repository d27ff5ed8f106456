"""Builders for small document DataFrames. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Column names the operators also use, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "checksum row words fingerprint score features spans parts rest address slot shard seed at "
    "group count fold toxic quality stratum length n_bytes _salt _other_doc_id"
).split()


def make_random_text(seed: int, n_words: int) -> str:
    """Generate reproducible text of random pseudo-words that varies by seed."""
    rng = random.Random(seed)
    syllables = "an be co du el fa gi ho in ju ka lo mi nu ös pé qui ra so tu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows with up to three partitions and conflicting column names."""
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    metadata_columns = {"lang": lit("en"), "n_chars": length("text").cast("bigint")}
    return docs_df.withColumns(
        metadata_columns | {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty and very long texts, null and negative IDs, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "two\u00a0Words İ\x00😀"),
        (9006, make_random_text(9006, 30_000)),
        (9007, make_random_text(9007, 80)),
        (9007, make_random_text(9007, 80)),
        (9008, make_random_text(9008, 80)),
        (9008, make_random_text(9009, 80)),
        (None, make_random_text(9010, 80)),
        (None, None),
        (-(2**63), make_random_text(9011, 80)),
    ]
