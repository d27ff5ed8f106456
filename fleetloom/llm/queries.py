"""Predefined corpus queries over the tables in a data directory, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from fleetloom.llm import (
    decontamination,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    tokens,
    toxicity,
    warc,
)
from fleetloom.llm.corpus import join_annotations, null_to_empty, read_corpus
from fleetloom.runtime import scratch_path


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out evaluation split (one third of all ids)."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with a checksum of its token ids and its sequence placement."""
    pieces = packing.split_documents(read_corpus(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards, read them back, and return each document's shard and size."""
    docs = read_corpus(spark, data_dir, "documents")
    shard_dir = scratch_path(spark, "shards")
    shards = sharding.write_shards(docs, shard_dir).selectExpr(
        "shard", "depth", "prefix", "n_bytes AS shard_bytes", "oversized"
    )
    stored_docs = sharding.read_shards(spark, shard_dir, docs.schema).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        "shard",
    )
    return join_annotations(stored_docs, shards, ["shard"])


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the size of its longest prefix that fits a sequence."""
    max_tokens = packing.SEQUENCE_TOKENS
    indexed_docs = tokens.index_prefixes(read_corpus(spark, data_dir, "documents"))
    return indexed_docs.withColumn(
        "fit_chars", tokens.max_prefix_length(max_tokens)
    ).select(
        *("doc_id", "n_bytes", "n_tokens"),
        (col("n_tokens") > max_tokens).alias("over_limit"),
        "fit_chars",
        tokens.tokens_in_prefix(col("fit_chars")).alias("fit_tokens"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark item."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    docs = read_corpus(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(docs, training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def warc_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = scratch_path(spark, "warc")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return warc.build_catalogue(warc.read_archives(spark, archive_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and result under its language's certified thresholds."""
    docs, labels = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.evaluate_quality(docs, labels).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rule", "tolerance"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication stats and a digest of the remaining text."""
    return repeats.remove_repeats(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
