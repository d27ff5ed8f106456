"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Two documents match if their 64-bit fingerprints are within Hamming distance ``radius``. Matches are
found with the covering family of Pagh (2016): for any ``radius`` bits, at least one mask ignores
them all, so every matching pair shares a bucket in some hash table.

Fingerprints are deduplicated before the search. Buckets that are still oversized are split by a
covering family over the bits their mask ignored, which bounds bucket size without losing matches.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    struct,
    transform,
    xxhash64,
)

from fleetloom.llm.batches import limit_arrow_batch_size, rebatch_by_group
from fleetloom.llm.corpus import (
    DOCUMENT_KEY,
    select_documents,
    select_keyed_texts,
    lower_ascii,
    build_shingles,
    exclude_documents,
    split_words,
)
from fleetloom.operators.barriers import parse_once
from fleetloom.operators.components import connected_components, find_local_roots
from fleetloom.operators.keyed import lookup_join, salted_lookup_join
from fleetloom.runtime import checkpoint_to_scratch

ALL_BITS = -1
_VOTE_BATCH_SIZE = 65_535
_ROW_BATCH_SIZE = 4_096


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the document key and a bigint SimHash ``fingerprint`` for each row.

    ASCII letters are lowercased. A bit is set if it is set in the XXH64 of more than half of the
    shingles, counting duplicates. A text with no words has a fingerprint of zero.
    """
    tokenized = parse_once(
        select_keyed_texts(docs), "words", split_words(lower_ascii(col("text")))
    )
    hashes = transform(
        build_shingles(col("words"), shingle_words), lambda s: xxhash64(s)
    )
    majority_udf = arrow_udf(_majority_bits, "bigint")
    return limit_arrow_batch_size(tokenized).select(
        *DOCUMENT_KEY, majority_udf(hashes).alias("fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    max_bucket_rows: int = 1_024,
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component_id`` and canonical-row flag ``leads``.

    A group is a connected component of matching documents, and ``component_id`` is its smallest id.
    Null and empty texts share a fingerprint of zero, so they are grouped together. A row with a null
    id is canonical only if its group has no non-null ids. Duplicate rows get identical results.
    """
    fingerprints = checkpoint_to_scratch(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    distinct = checkpoint_to_scratch(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "prints",
    )
    components = connected_components(
        find_hamming_edges(distinct, radius, max_bucket_rows)
    )
    matched = checkpoint_to_scratch(
        distinct.join(components.toDF("fingerprint", "group"), "fingerprint"), "linked"
    )
    canonical_by_group = matched.groupBy("group").agg(F.min("first").alias("leader"))
    with_canonical = salted_lookup_join(
        matched, canonical_by_group, ["group"], "fingerprint"
    ).select("fingerprint", "leader")
    canonical_by_fingerprint = distinct.join(
        with_canonical, "fingerprint", "left"
    ).select("fingerprint", coalesce("leader", "first").alias("leader"))
    return salted_lookup_join(
        fingerprints, canonical_by_fingerprint, ["fingerprint"], "doc_id"
    ).select(
        *fingerprints.columns,
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(docs, shingle_words, radius)
    key_counts = groups.groupBy(*DOCUMENT_KEY, "leads").count()
    duplicate_keys = checkpoint_to_scratch(
        key_counts.where(~col("leads") | (col("count") > 1)), "surplus"
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    duplicate_canonical_keys = duplicate_keys.where("leads")
    if duplicate_canonical_keys.isEmpty():
        return unique_docs
    canonical_copies = select_keyed_texts(
        select_documents(docs, duplicate_canonical_keys), struct("*").alias("row")
    )
    return unique_docs.union(
        canonical_copies.dropDuplicates(list(DOCUMENT_KEY)).select("row.*")
    )


def covering_family(mask: int, radius: int) -> list[int]:
    """Return submasks of ``mask`` such that any ``radius`` of its bits lie within one of them.

    Each submask has at most about half of the bits. Every bit is assigned a non-zero binary vector
    of length ``radius + 1``. Any ``radius`` vectors are orthogonal to some non-zero vector, and each
    non-zero vector selects one submask.
    """
    # Assign unit vectors first so that no submask contains every bit, even for a small mask.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bit_values = [
        -(1 << 63) if bit == 63 else 1 << bit for bit in range(64) if mask >> bit & 1
    ]
    submasks = {
        sum(
            bit
            for bit, bit_vector in zip(bit_values, cycle(vectors))
            if (bit_vector & vector).bit_count() % 2 == 0
        )
        for vector in vectors
    }
    return sorted(submasks)


def find_hamming_edges(
    fingerprints: DataFrame, radius: int = 3, max_bucket_rows: int = 1_024
) -> DataFrame:
    """Return ``src``, ``dst`` edges between distinct fingerprints.

    The edges yield the same connected components as linking every pair within ``radius``.
    """
    if max_bucket_rows < 2**radius:
        raise ValueError("A bucket must be able to hold all values of `radius` bits.")
    pending = fingerprints.select(
        "fingerprint", lit(ALL_BITS).cast("bigint").alias("ignored")
    )
    masks, bounded_buckets, bucket_key = [ALL_BITS], [], ["ignored", "shared"]
    while masks:
        families_json = json.dumps(
            {mask: covering_family(mask, radius) for mask in masks}
        )
        family_by_mask = from_json(lit(families_json), "map<string, array<bigint>>")
        family = family_by_mask[col("ignored").cast("string")]
        bucketed = pending.select("fingerprint", explode(family).alias("ignored"))
        bucketed = bucketed.withColumn("shared", expr("fingerprint & ~ignored"))
        if bounded_buckets:
            bucketed = bucketed.distinct()
        sizes = bucketed.groupBy(*bucket_key).count()
        oversized = checkpoint_to_scratch(
            sizes.where(col("count") > max_bucket_rows).select(*bucket_key), "crowded"
        )
        # Safe to collect: the number of masks is bounded by the radius, not the data size.
        masks = [mask for (mask,) in oversized.select("ignored").distinct().collect()]
        bounded_buckets.append(
            lookup_join(bucketed, oversized, bucket_key, "left_anti")
            if masks
            else bucketed
        )
        if masks:
            pending = checkpoint_to_scratch(
                lookup_join(bucketed, oversized, bucket_key, "left_semi"), "crowd"
            )
    members = reduce(DataFrame.union, bounded_buckets).select(
        xxhash64(*bucket_key).alias("bucket"), "fingerprint"
    )
    sorted_members = members.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_members.mapInArrow(
        partial(_spanning_edges, radius=radius), "src bigint, dst bigint"
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    counts = hashes.value_lengths().to_numpy()
    votes = np.zeros((len(hashes), 64), np.int64)
    for row, end in enumerate(np.cumsum(counts).tolist()):
        for start in range(end - counts[row], end, _VOTE_BATCH_SIZE):
            bits = np.unpackbits(hash_bytes[start : min(end, start + _VOTE_BATCH_SIZE)])
            votes[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return pa.array(np.packbits(2 * votes > counts[:, None]).view(np.int64))


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and emit at most one edge per member."""
    for batch in rebatch_by_group(batches, "bucket", _ROW_BATCH_SIZE):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bucket_ends = np.searchsorted(buckets, buckets, side="right")
        left, step, edges = np.arange(len(batch)), 1, []
        while len(left := left[left + step < bucket_ends[left]]):
            distances = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + step]).view(np.uint64)
            )
            if len(matches := left[distances <= radius]):
                edges.append(
                    np.column_stack(
                        [fingerprints[matches], fingerprints[matches + step]]
                    )
                )
            step += 1
        if edges:
            roots = find_local_roots(
                pd.DataFrame(np.concatenate(edges), columns=["src", "dst"])
            )
            roots = roots[roots.node != roots.leader]
            yield pa.record_batch(
                {"src": roots.node.to_numpy(), "dst": roots.leader.to_numpy()}
            )
