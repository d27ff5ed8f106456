"""Test benchmark overlap detection against a brute-force sliding-window reference."""

import random
import re
from collections import Counter

import pytest

from fleetloom.llm.decontamination import (
    OverlapConfig,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.documents import make_edge_case_rows, make_random_text, table
from tests.support import to_multiset

BENCHMARK_ITEMS = [
    (1, make_random_text(101, 13)),
    (2, make_random_text(102, 40)),
    (3, make_random_text(103, 11)),
    (4, make_random_text(104, 10)),
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def brute_force_overlap(doc_text, item_text):
    doc_words, item_words = (
        re.findall(r"\w+", (t or "").lower()) for t in (doc_text, item_text)
    )
    matching_windows = []
    for shift in range(-len(item_words), len(doc_words)):
        aligned_words = enumerate(item_words, shift)
        match_positions = [
            pos
            for pos, word in aligned_words
            if 0 <= pos < len(doc_words) and doc_words[pos] == word
        ]
        windows = (
            [pos for pos in match_positions if start <= pos < start + 13]
            for start in match_positions
        )
        matching_windows += [window for window in windows if len(window) >= 11]
    return matching_windows and (
        min(map(min, matching_windows)),
        max(map(max, matching_windows)),
        13 - max(map(len, matching_windows)),
    )


@pytest.mark.parametrize("block_words", [1_000_000, 30])
def test_edited_passage_overlaps_match_brute_force(spark, block_words):
    rng, rows = random.Random(1), []
    for doc_id in range(200):
        passage = rng.choice(BENCHMARK_ITEMS)[1].split()[rng.randrange(3) :][
            : rng.randint(10, 25)
        ]
        for pos in rng.sample(range(len(passage)), rng.randrange(5)):
            passage[pos] = "replaced"
        padding = [
            make_random_text(doc_id + seed_offset, rng.choice([0, 20]))
            for seed_offset in (500, 900)
        ]
        reformatted = ",\n".join(passage).upper()
        rows.append((doc_id, f"{padding[0]} {reformatted}. {padding[1]}"))
    expected = Counter(
        (doc_id, item_id, *match)
        for doc_id, text in rows
        for item_id, item_text in BENCHMARK_ITEMS
        if (match := brute_force_overlap(text, item_text))
    )
    match = find_benchmark_overlaps(
        table(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        block_words=block_words,
    )
    assert to_multiset(match.drop("checksum")) == expected
    assert {overlap[-1] for overlap in expected} == {0, 1, 2}


def test_finds_overlap_across_chunk_boundary_of_long_item(spark):
    item_text = make_random_text(1, 3_000)
    docs_df = table(spark, [(1, " ".join(item_text.split()[1_018:1_030]))])
    assert (
        find_benchmark_overlaps(docs_df, make_benchmark_df(spark, [(5, item_text)]))
        .first()
        .item_id
        == 5
    )


def test_repetitive_text_does_not_cause_join_explosion(spark):
    docs_df = table(spark, [(1, "0 1 " * 25_000)])
    benchmark_df = make_benchmark_df(spark, [(5, "1 0 " * 25_000)])
    overlaps_df = find_benchmark_overlaps(docs_df, benchmark_df)
    assert to_multiset(overlaps_df.drop("checksum")) == Counter([(1, 5, 0, 49_999, 0)])


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    leaked_text = make_random_text(9006, 30_000)[-300:]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (None, leaked_text),
            (2, None),
            (3, ""),
            *[(4, make_random_text(9008, 20))] * 2,
        ],
    )
    docs_df = table(spark, make_edge_case_rows())
    flagged_df = flag_contaminated(docs_df, benchmark_df)
    assert flagged_df.count() == len(make_edge_case_rows())
    assert to_multiset(flagged_df.filter("contaminated"), "doc_id", "n_items") == {
        (9006, 1): 1,
        (9008, 1): 1,
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert to_multiset(docs_df, "doc_id") - to_multiset(clean_df, "doc_id") == Counter(
        [(9006,), (9008,)]
    )


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            table(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert drop_contaminated(
        table(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=("######",))
