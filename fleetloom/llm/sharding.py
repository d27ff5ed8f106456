"""Size-bounded sharding using extendible hashing.

A document's address is a 62-bit hash, and a shard holds all addresses with a given prefix. Starting
from a single bucket, only buckets over the byte limit are split, on their next bit. As a corpus
grows, shards that stay within the limit therefore keep their names and their documents.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetloom.llm.corpus import join_annotations, null_to_empty
from fleetloom.runtime import checkpoint_to_scratch

ADDRESS_BITS = 62
SHARD_BYTES = 16 << 20

_TEXT_HASH_BITS = 16
_BITS_PER_PASS = 8


def plan_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return one row per shard, including empty shards, covering the whole address space.

    The columns are ``shard``, ``depth``, ``prefix``, ``n_docs``, ``n_bytes`` and ``oversized``.
    Sizes are UTF-8 bytes of text, treating null as empty. A shard is ``oversized`` only if it cannot
    be split: it holds a single document over the limit, or duplicates of one row. Null ids are
    hashed like any other value. An empty input produces one empty shard.
    """
    sizes = checkpoint_to_scratch(
        docs.select(hash_address().alias("address"), _text_bytes().alias("n_bytes")),
        "sizes",
    )
    (total_bytes,) = sizes.agg(coalesce(F.sum("n_bytes"), lit(0))).first()
    must_split = (col("n_bytes") > max_bytes) & (col("lowest") < col("highest"))

    # Each pass aggregates several levels at once. The first reaches the depth at which an average
    # bucket fits the limit; later passes only process documents in buckets that still exceed it.
    min_depth = 0
    max_depth = math.ceil(math.log2(total_bytes / max_bytes + 1)) + 1
    levels = []
    while True:
        levels.append(
            checkpoint_to_scratch(
                _aggregate_bucket_sizes(sizes, min_depth, max_depth), "buckets"
            )
        )
        prefixes_to_split = (
            levels[-1].filter(must_split & (col("depth") == max_depth)).select("prefix")
        )
        if prefixes_to_split.isEmpty():
            break
        bucketed = sizes.withColumn(
            "prefix", _address_prefix(col("address"), max_depth)
        )
        sizes = checkpoint_to_scratch(
            bucketed.join(prefixes_to_split, "prefix", "left_semi"), "sizes"
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, ADDRESS_BITS)

    buckets = reduce(DataFrame.union, levels)
    root = docs.sparkSession.range(0, 1, 1, 1).selectExpr("0 AS depth", "id AS prefix")
    children = buckets.filter(must_split).selectExpr(
        "depth + 1 AS depth", "explode(array(2 * prefix, 2 * prefix + 1)) AS prefix"
    )
    nodes = root.union(children).join(buckets, ["depth", "prefix"], "left").fillna(0)
    shards = nodes.filter(~must_split).select(
        expr("concat('s', lpad(bin(prefix), depth, '0'))").alias("shard"),
        *("depth", "prefix", "n_docs", "n_bytes"),
        (col("n_bytes") > max_bytes).alias("oversized"),
    )
    return checkpoint_to_scratch(shards, "shards")


def assign_shards(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """Add a ``shard`` column to every row, replacing any existing column of that name.

    The directory has one slot per fixed-length prefix, and a shallower shard spans several slots.
    The prefix length scales with the shard count rather than the maximum depth, so a long chain of
    splits cannot inflate the directory; the few deeper shards share a slot.
    """
    num_shards, max_depth = shards.agg(count("*"), F.max("depth")).first()
    slot_bits = min(max_depth, num_shards.bit_length())
    first_slot = f"shiftright(shiftleft(prefix, {ADDRESS_BITS} - depth), {ADDRESS_BITS - slot_bits})"
    slots = f"sequence({first_slot}, {first_slot} + shiftleft(1L, greatest({slot_bits} - depth, 0)) - 1)"
    directory = (
        shards.withColumn("slot", explode(expr(slots)))
        .groupBy("slot")
        .agg(collect_list(struct("depth", "prefix", "shard")).alias("entries"))
    )
    rows = docs.select(struct("*").alias("row"), hash_address().alias("address"))
    with_slot = rows.withColumn("slot", _address_prefix(col("address"), slot_bits))
    rows = join_annotations(with_slot, directory, ["slot"])
    entry = f"filter(entries, e -> shiftright(address, {ADDRESS_BITS} - e.depth) = e.prefix)[0]"
    assigned = col("row").withField("shard", expr(entry)["shard"])
    return rows.select(assigned.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard to a new directory and return the shard plan.

    The plan is written last, as ``manifest``, so its presence means all shards are complete.
    """
    shards = plan_shards(docs, max_bytes)
    assigned = assign_shards(docs, shards).repartition("shard")
    assigned.write.partitionBy("shard").parquet(f"{path}/data", compression="zstd")
    shards.write.parquet(f"{path}/manifest")
    return shards


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the documents written by :func:`write_shards`, including the ``shard`` column."""
    data_schema = StructType(
        [field for field in schema if field.name.lower() != "shard"]
    )
    return spark.read.schema(data_schema.add("shard", "string")).parquet(f"{path}/data")


def hash_address() -> Column:
    """Hash the id, taking the low bits from the text hash to separate texts that share an id."""
    id_hash = shiftrightunsigned(
        xxhash64(col("doc_id").cast("bigint")), 64 - ADDRESS_BITS + _TEXT_HASH_BITS
    )
    text_hash = shiftrightunsigned(
        xxhash64(null_to_empty("text")), 64 - _TEXT_HASH_BITS
    )
    return shiftleft(id_hash, _TEXT_HASH_BITS) + text_hash


def _text_bytes() -> Column:
    return octet_length(null_to_empty("text")).cast("bigint")


def _address_prefix(address: Column, depth: int) -> Column:
    return shiftright(address, ADDRESS_BITS - depth)


def _aggregate_bucket_sizes(
    sizes: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Roll up the sizes of non-empty buckets from ``max_depth`` to ``min_depth``, inclusive."""
    leaves = sizes.groupBy(
        _address_prefix(col("address"), max_depth).alias("leaf")
    ).agg(
        count("*").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    exploded = leaves.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    return exploded.groupBy(
        "depth", expr(f"shiftright(leaf, {max_depth} - depth) AS prefix")
    ).agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
