"""Helpers to save a text column verbatim, one file per row, and parse row keys from the paths."""

import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, regexp_extract

from fleetloom.runtime import register_pickle_by_value, checkpoint_to_scratch
from fleetloom.sources.files import make_folder, mounted_path

register_pickle_by_value(__name__)


def save_texts(df: DataFrame, key: str, text: str, folder: str, suffix: str) -> None:
    """Save each row's text byte for byte to a new shared folder, named ``<key>=<key value>``.

    On a mounted file system, tasks write the files directly and append the suffix. Otherwise
    Spark's text writer is used, and the name applies to the file's partition directory.
    """
    spark = df.sparkSession
    text_df = df.select(key, col(text).alias("text"))
    if local_path := mounted_path(spark, folder):
        Path(local_path).mkdir(parents=True)
        text_df.mapInArrow(
            partial(_write_files, local_path, key, suffix), f"{key} bigint"
        ).count()
        return
    # The writer always appends a line separator, so use each text's last character as lineSep.
    make_folder(spark, folder)
    text_df = checkpoint_to_scratch(
        text_df.filter("text != ''").withColumn("last", expr("right(text, 1)")), "texts"
    )
    for (last_char,) in text_df.select("last").distinct().collect():
        trimmed_df = text_df.filter(col("last") == last_char).selectExpr(
            key, "left(text, length(text) - 1)"
        )
        trimmed_df.write.mode("append").partitionBy(key).text(folder, lineSep=last_char)


def parse_key_from_path(path: str, key: str) -> Column:
    """Parse the integer row key from a path written by :func:`save_texts`; null if absent."""
    return regexp_extract(path, rf".*/{key}=(-?[0-9]+)", 1).try_cast("bigint")


def _write_files(
    folder: str, key: str, suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key_value, text in zip(batch[key].to_pylist(), batch["text"]):
            # Write a hidden temp file first so a failed or retried task leaves no partial output.
            temp_path = Path(folder, f".{uuid.uuid4().hex}")
            temp_path.write_bytes(text.as_buffer())
            temp_path.replace(Path(folder, f"{key}={key_value}{suffix}"))
        yield batch.select([key])
