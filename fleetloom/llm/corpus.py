"""Shared helpers for corpus operators: reading documents, keying them and joining annotations.

A document table has an integer ``doc_id`` and a string ``text``. Null text is treated as empty.
Operators read only the columns they reference, so other columns can have any name.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    to_json,
    transform,
    translate,
)

from fleetloom.operators.keyed import lookup_join
from fleetloom.runtime import checkpoint_to_scratch

# Join key between documents and annotations. The text checksum distinguishes different texts
# that have a duplicate or null id.
DOCUMENT_KEY = ("doc_id", "checksum")

WORD = r"[^\x20\x09-\x0D]+"

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(column), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def build_shingles(words: Column, length: int) -> Column:
    """Build space-joined shingles of ``length`` words. Shorter input yields one, or none if empty."""
    num_shingles = greatest(size(words) - (length - 1), lit(1))
    return transform(
        F.slice(words, 1, num_shingles),
        lambda word, i: concat_ws(
            " ", word, *(get(words, i + k) for k in range(1, length))
        ),
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the document key, the text (empty if null) and any ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        F.hash(null_to_empty("text")).alias("checksum"),
        null_to_empty("text").alias("text"),
        *extra_cols,
    )


def join_annotations(
    df: DataFrame,
    annotations: DataFrame,
    keys: Sequence[str] = DOCUMENT_KEY,
    how: str = "left",
) -> DataFrame:
    """Join a wide DataFrame to narrow annotations using null-safe key equality.

    The annotations are checkpointed and measured first. If they fit within ``BROADCAST_ROWS`` and
    ``BROADCAST_BYTES``, they are broadcast to avoid shuffling ``df``; otherwise both sides shuffle.
    """
    annotations = checkpoint_to_scratch(annotations, "findings")
    if annotations.count() <= BROADCAST_ROWS:
        (size_bytes,) = annotations.agg(
            F.sum(octet_length(to_json(struct("*"))))
        ).first()
        if (size_bytes or 0) <= BROADCAST_BYTES:
            annotations = broadcast(annotations)
    return lookup_join(df, annotations, keys, how)


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``excluded_keys``, preserving all columns."""
    return _select_by_key(docs, excluded_keys, "left_anti")


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in ``selected_keys``, preserving all columns."""
    return _select_by_key(docs, selected_keys, "left_semi")


def _select_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = select_keyed_texts(docs, struct("*").alias("row"))
    return join_annotations(keyed_docs, keys.select(*DOCUMENT_KEY), how=how).select(
        "row.*"
    )
