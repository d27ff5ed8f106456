"""Test SimHash near-duplicate groups against an all-pairs Python reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fleetloom.llm import simhash
from tests.llm.documents import make_edge_case_rows, make_random_text, table
from tests.support import to_multiset


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    set_bits = (
        bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in set_bits))


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def is_within_hamming_distance(left, right, radius=3):
    return ((left ^ right) % 2**64).bit_count() <= radius


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("bits", [simhash.ALL_BITS, 0x0F0F_1234_00FF, 0b1011_0001])
def test_masks_cover_all_bit_flips_within_radius(bits, radius):
    masks = simhash.covering_family(bits, radius)
    assert all(mask & ~bits == 0 and mask != bits for mask in masks)
    for flipped_bits in combinations(
        [bit for bit in range(64) if bits >> bit & 1], radius
    ):
        assert any(all(mask >> bit & 1 for bit in flipped_bits) for mask in masks)


@pytest.mark.parametrize("bucket_rows", [1_024, 8])
def test_connected_components_match_all_pairs_comparison(spark, bucket_rows):
    rng, fingerprints = random.Random(1), set()
    for cluster_size in (2, 2, 3, 5, 40, 300):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(0, 64, 3), rng.randint(1, 6))
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    actual_edges = simhash.find_hamming_edges(fingerprints_df, 3, bucket_rows).collect()
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair)
    ]
    assert find_connected_components(
        fingerprints, actual_edges
    ) == find_connected_components(fingerprints, expected_edges)


def test_groups_duplicates_near_duplicates_and_edge_case_rows(spark):
    base_text = make_random_text(1, 1_500)
    edited_rows = [
        (n, f"{base_text} {make_random_text(n, n - 9)}") for n in range(10, 40)
    ]
    rows = [
        (3, base_text.upper()),
        (4, base_text),
        (5, base_text.replace(" ", "\n ")),
        *edited_rows,
        *make_edge_case_rows(),
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if is_within_hamming_distance(*pair)
        ),
    )

    def get_component_id(fp):
        doc_ids = [
            n
            for (n, _), other_fp in zip(rows, fingerprints)
            if other_fp in components[fp] and n is not None
        ]
        return min(doc_ids, default=None)

    groups_df = simhash.near_duplicate_groups(table(spark, rows))
    expected = Counter(
        (n, fp, get_component_id(fp)) for (n, _), fp in zip(rows, fingerprints)
    )
    assert to_multiset(groups_df, "doc_id", "fingerprint", "component_id") == expected
    assert len(components[fingerprint(base_text)]) > 2


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = make_random_text(1, 99)
    text_b = make_random_text(2, 99)
    docs_df = table(
        spark,
        [
            (None, text_a),
            (7, text_a),
            (8, text_a),
            (2, text_b),
            (2, text_b),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id", "fingerprint") == Counter(
        (n, "mine") for n in (7, 2, 4)
    )


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(table(spark, [])).count() == 0
