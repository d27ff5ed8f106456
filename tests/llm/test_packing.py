"""Test the bin-packing local search and the round trip from documents to packed sequences."""

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetloom.llm import packing
from fleetloom.llm.bpe import read_vocabulary
from tests.llm.documents import make_edge_case_rows, make_random_text, table
from tests.support import to_multiset


def test_swaps_use_fewer_bins_than_best_fit():
    initial_bins = packing.best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(initial_bins) == 3
    assert sorted(map(sorted, packing.improve_by_swaps(initial_bins, 10))) == [
        [3, 3, 4],
        [3, 3, 4],
    ]


def test_swaps_two_pieces_for_one():
    assert sorted(
        map(sum, packing.improve_by_swaps([[60, 15, 15], [40, 45]], 100))
    ) == [75, 100]


def test_swaps_reduce_sequence_count_without_short_documents():
    lengths = random.Random(1).choices(range(400, 900), k=3_000)
    initial_bins = packing.best_fit_decreasing(lengths, 2_048)
    initial_count = len(initial_bins)
    assert len(packing.improve_by_swaps(initial_bins, 2_048)) < 0.98 * initial_count


@given(st.lists(st.integers(1, 50), max_size=40))
@settings(deadline=None, max_examples=300)
def test_swaps_reach_local_optimum_of_squared_fill(lengths):
    bins = packing.improve_by_swaps([[length] for length in lengths], 50)
    assert Counter(length for bin_items in bins for length in bin_items) == Counter(
        lengths
    )
    assert all(0 < sum(bin_items) <= 50 for bin_items in bins)

    def get_subset_sums(bin_items):
        return {
            sum(subset)
            for size in (0, 1, 2)
            for subset in combinations(bin_items, size)
        }

    for fuller_bin, emptier_bin in combinations(sorted(bins, key=sum, reverse=True), 2):
        gains = {
            added - removed
            for removed in get_subset_sums(fuller_bin)
            for added in get_subset_sums(emptier_bin)
        }
        assert not any(0 < gain <= 50 - sum(fuller_bin) for gain in gains)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_splits_documents_with_custom_tokenizers(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [text or "" for _, text in make_edge_case_rows()]
    if name.endswith(".model"):
        token_ids = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encodings = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
        token_ids = [encoding.ids for encoding in encodings]
    expected = Counter(
        (doc_id, start, tuple([*ids, 2][start : start + 2_048]))
        for (doc_id, _), ids in zip(make_edge_case_rows(), token_ids)
        for start in range(0, len(ids) + 1, 2_048)
    )
    pieces = packing.split_documents(
        table(spark, make_edge_case_rows()), path, end_id=2
    ).collect()
    actual = Counter(
        (p.doc_id, p.start, tuple(np.frombuffer(p.ids, "<u4"))) for p in pieces
    )
    assert actual == expected


def test_packed_sequences_preserve_all_document_tokens(spark):
    rows = [
        *((n, make_random_text(n, n % 70)) for n in range(300)),
        (300, "a " * 127),
        *make_edge_case_rows(),
    ]
    pieces_df = packing.split_documents(table(spark, rows), capacity=128)
    packed_df = packing.pack_pieces(pieces_df, capacity=128, group_pieces=500)
    packed_rows = packed_df.collect()
    sequences = {
        s.sequence_id: s.ids for s in packing.assemble_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_str(read_vocabulary())
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 128)):
            expected[doc_id, piece, start, ids[start : start + 128].tobytes()] += 1
    assert expected == Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][4 * p.offset :][: 4 * p.length],
        )
        for p in packed_rows
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda p: p.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 128
    assert len(sequence_lengths) <= 1.02 * math.ceil(
        sum(sequence_lengths.values()) / 128
    )


def make_pieces_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id bigint, piece int, length bigint, group string"
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    rows = [(n, 0, 3 + n % 2, "mine") for n in range(120)]
    pieces_df = make_pieces_df(spark, rows)
    single_partition, multi_partition = (
        to_multiset(packing.pack_pieces(pieces_df.repartition(n), 12, 40))
        for n in (1, 5)
    )
    assert single_partition == multi_partition
    assert Counter(row[:4] for row in single_partition.elements()) == Counter(rows)


def test_spare_capacity_is_reused_across_groups(spark):
    lengths = random.Random(2).choices(range(1, 40), k=4_000)
    pieces_df = make_pieces_df(
        spark, [(n, 0, length, "mine") for n, length in enumerate(lengths)]
    )
    packed_rows = packing.pack_pieces(pieces_df, 128, group_pieces=200).collect()
    assert sorted((p.doc_id, p.length) for p in packed_rows) == list(enumerate(lengths))
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda p: p.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 128
    assert len(sequence_lengths) == math.ceil(sum(lengths) / 128)


def test_duplicate_rows_are_preserved_and_spread_across_groups(spark):
    pieces_df = make_pieces_df(spark, [(None, 0, 1, "mine")] * 400).coalesce(1)
    pieces_per_sequence = to_multiset(
        packing.pack_pieces(pieces_df, 400, group_pieces=50), "sequence_id"
    )
    assert (
        pieces_per_sequence.total() == 400 and max(pieces_per_sequence.values()) < 100
    )


def test_handles_empty_input(spark):
    assert packing.pack_pieces(packing.split_documents(table(spark, []))).count() == 0
