"""Read the raw GPS feed: JSON arrays stored in a table of responses or in saved files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, posexplode_outer, when

from fleetloom.functions.json_text import array_elements, is_array
from fleetloom.operators.barriers import parse_once
from fleetloom.runtime import shuffle_partition_count
from fleetloom.sources.files import read_whole_files
from fleetloom.sources.records import BREADCRUMB_FEED, decode
from fleetloom.sources.text_files import parse_key_from_path, save_texts

HTTP_OK = 200

# Adjacent records are similar, so shuffling them in contiguous chunks compresses well.
_ELEMENTS_PER_CHUNK = 128


def split_responses(responses_df: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per array ``element``, with a zero-based ``record_no``.

    A response is valid if its status is 200 and its whole body is one JSON array. No response is
    dropped: an empty or invalid one yields a single row with a null element, and ``fault`` gives
    the reason if it is invalid. One body can hold a whole day, so the elements are repartitioned
    across all tasks for downstream decoding.
    """
    passthrough_columns = [name for name in responses_df.columns if name != "body"]
    elements = when(col("status") == HTTP_OK, array_elements(col("body")))
    parsed_df = responses_df.withColumn("_elements", elements).withColumn(
        "fault", classify_response_fault("_elements")
    )
    exploded_df = parsed_df.select(
        *passthrough_columns,
        "fault",
        posexplode_outer("_elements").alias("record_no", "element")
    )
    chunk_id = floor(col("record_no") / _ELEMENTS_PER_CHUNK)
    return exploded_df.repartition(
        shuffle_partition_count(exploded_df.sparkSession),
        *passthrough_columns,
        chunk_id
    )


def classify_response_fault(parsed_column: str) -> Column:
    """Return why a response is invalid, given a column that is null unless its body is an array."""
    has_bad_status = ~col("status").eqNullSafe(HTTP_OK)
    return when(has_bad_status, "bad_status").when(
        col(parsed_column).isNull(), "not_an_array"
    )


def is_first_row() -> Column:
    """Return a predicate that matches exactly one row of each exploded response."""
    return coalesce("record_no", lit(0)) == 0


def decode_elements(elements_df: DataFrame) -> DataFrame:
    """Add the raw breadcrumb fields to exploded responses, preserving all rows."""
    return decode(elements_df, col("element"), BREADCRUMB_FEED)


def select_raw_readings(decoded_df: DataFrame) -> DataFrame:
    """Select the decoded elements that are JSON objects, using their array index as ``seq``."""
    records_df = decoded_df.filter("is_record").drop("element", "is_record")
    return records_df.withColumn("seq", col("record_no").cast("bigint"))


def save_bodies(responses_df: DataFrame, folder: str) -> None:
    """Save each valid body verbatim to a new shared folder, with its response ID in the path."""
    successful_df = responses_df.filter(col("status") == HTTP_OK)
    valid_df = parse_once(successful_df, "usable", is_array(col("body"))).filter(
        "usable"
    )
    save_texts(valid_df, "response_id", "body", folder, ".json")


def parse_response_id(path_column: str) -> Column:
    """Parse the response ID from the path of a file written by :func:`save_bodies`."""
    return parse_key_from_path(path_column, "response_id")


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all JSON array files under a folder into one row per element, with its ``file`` path."""
    bodies_df = read_whole_files(spark, folder).withColumnRenamed("text", "body")
    return split_responses(bodies_df.withColumn("status", lit(HTTP_OK))).drop("status")
