"""Test sharding against a recursive extendible hashing reference and with a write/read round trip."""

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lpad, octet_length

from fleetloom.llm import sharding
from tests.llm.documents import make_edge_case_rows, make_random_text, table
from tests.support import to_multiset

ROWS = [(n, make_random_text(n, 5 + n % 60)) for n in range(400)]


def split(documents, max_bytes, prefix=""):
    """Recursively split (address bits, byte size) pairs and return total bytes by shard name."""
    total_bytes = sum(n_bytes for _, n_bytes in documents)
    if total_bytes <= max_bytes or len({bits for bits, _ in documents}) == 1:
        return {f"s{prefix}": total_bytes}
    zero_bucket, one_bucket = (
        [d for d in documents if d[0].startswith(prefix + bit)] for bit in "01"
    )
    return split(zero_bucket, max_bytes, prefix + "0") | split(
        one_bucket, max_bytes, prefix + "1"
    )


def test_splits_only_oversized_buckets_and_writes_all_rows(spark, tmp_path):
    max_bytes = 3_000
    output_dir = str(tmp_path / "shards")
    docs_df = table(
        spark,
        [
            *ROWS,
            *make_edge_case_rows(),
            *((None, make_random_text(n, 200)) for n in range(9)),
        ],
    )
    size_col = coalesce(octet_length("text"), lit(0))
    address_sizes = docs_df.select(
        lpad(F.bin(sharding.hash_address()), 62, "0"), size_col
    ).collect()
    expected = split(address_sizes, max_bytes)

    shards_df = sharding.write_shards(docs_df, output_dir, max_bytes)
    assert dict(shards_df.select("shard", "n_bytes").collect()) == expected
    assert to_multiset(shards_df.filter("oversized"), "n_docs") == Counter([(1,)])

    stored_df = sharding.read_shards(spark, output_dir, docs_df.schema)
    assert to_multiset(stored_df.drop("shard")) == to_multiset(docs_df.drop("shard"))
    expected_nonempty = {name: n_bytes for name, n_bytes in expected.items() if n_bytes}
    shard_sizes_df = (
        stored_df.groupBy("shard").agg(F.sum(size_col).alias("n")).filter("n > 0")
    )
    assert dict(shard_sizes_df.collect()) == expected_nonempty
    assert len(stored_df.inputFiles()) == shards_df.filter("n_docs > 0").count()


def test_adding_documents_reassigns_only_rows_in_split_shards(spark):
    def get_shard_assignments(rows):
        docs_df = table(spark, rows)
        assigned_df = sharding.assign_shards(
            docs_df, sharding.plan_shards(docs_df, 3_000)
        )
        return dict(assigned_df.select("doc_id", "shard").collect())

    before = get_shard_assignments(ROWS[:360])
    after = get_shard_assignments(ROWS)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] != shard for doc_id, shard in before.items()) < 180


def test_empty_input_produces_one_empty_shard(spark, tmp_path):
    docs_df = table(spark, [])
    output_dir = str(tmp_path / "shards")
    assert to_multiset(
        sharding.write_shards(docs_df, output_dir), "shard", "n_docs"
    ) == Counter([("s", 0)])
    assert sharding.read_shards(spark, output_dir, docs_df.schema).count() == 0
