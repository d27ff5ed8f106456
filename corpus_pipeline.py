"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are checkpointed to shared storage,
so losing an executor only reruns tasks in the current stage, not the upstream stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from fleetloom.llm import decontamination, packing, repeats, simhash, toxicity
from fleetloom.llm.corpus import read_corpus
from fleetloom.llm.queries import training_labels
from fleetloom.runtime import checkpoint_to_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``data_dir`` and drop the documents it flags."""
    model = toxicity.train_toxicity_model(docs, training_labels(spark, data_dir))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints linked by Hamming distance <= 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def strip_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove any remaining duplicate substrings of at least 200 bytes."""
    return repeats.strip_repeats(docs, min_bytes=200)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item in ``data_dir``."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, data_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk of token IDs a sequence and offset."""
    packed = packing.pack_pieces(packing.split_documents(docs))
    return packed.select(
        *("doc_id", "piece", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("sequence_id", "offset", "ids"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", strip_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the packed chunks."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_scratch(stage(spark, docs, data_dir), name)
    return docs
