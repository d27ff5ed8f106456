"""Test substring deduplication against brute-force window counts, and suffix order against a naive sort."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetloom.llm.batches import flatten_bytes
from fleetloom.llm.prefix_free import TriggerParser, sort_suffixes
from fleetloom.llm.repeats import remove_repeats, strip_repeats
from tests.llm.documents import make_edge_case_rows, make_random_text, table
from tests.support import to_multiset

REPETITIVE_TEXTS = st.lists(
    st.text("ab\0", max_size=90).map(str.encode), min_size=1, max_size=5
)


def brute_force_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                repeat_mask[pos : pos + length] = True
        span_bounds = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(text), tuple(
            zip(span_bounds[::2], span_bounds[1::2])
        ), remaining_bytes


def assert_matches_brute_force(spark, rows, length, **options):
    result_rows = remove_repeats(table(spark, rows), length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_remove_repeats(rows, length))


@given(REPETITIVE_TEXTS, st.integers(10, 31))
@settings(deadline=None)
def test_every_window_has_exactly_one_first_trigger(texts, window_size):
    parser = TriggerParser(window_size)
    data, offsets = flatten_bytes(pa.array(texts))
    triggers = parser.triggers(data, offsets)
    starts = [
        pos
        for first, last in zip(triggers.first, triggers.last)
        for pos in range(first, last + 1)
    ]
    assert starts == [
        pos
        for a, b in zip(offsets, offsets[1:])
        for pos in range(a, b - window_size + 1)
    ]
    assert (triggers.at + parser.width <= triggers.first + window_size).all()


@given(REPETITIVE_TEXTS, st.integers(10, 21))
@settings(deadline=None)
def test_suffix_sort_matches_lexicographic_order(texts, window_size):
    parser = TriggerParser(window_size)
    data, offsets = flatten_bytes(
        pa.array([*texts, b"b" + texts[0] * 2, b"ab" * window_size])
    )
    triggers = parser.triggers(data, offsets)
    contexts = [
        data[a : b + window_size].tobytes()
        for a, b in zip(triggers.first, triggers.last)
    ]
    order = sort_suffixes(parser, pa.array(contexts), triggers.at - triggers.first)
    windows = [
        contexts[c][pos : pos + window_size]
        for c, pos in zip(order.context, order.start)
    ]
    assert windows == sorted(windows)
    for previous, current, lcp_length in zip(windows, windows[1:], order.shared[1:]):
        assert lcp_length in (0, len(commonprefix([previous, current])))
        assert (lcp_length == window_size) == (previous == current)


def test_handles_minimum_length_boundary_and_edge_case_rows(spark):
    letters = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=900))
    min_length_repeat = letters[:200]
    short_repeat = letters[200:399]
    intra_doc_repeat = letters[400:650]
    rows = [
        (
            1,
            f"{make_random_text(1, 50)}<{min_length_repeat}>{make_random_text(2, 50)}<{short_repeat}>",
        ),
        (2, f"{min_length_repeat}]{make_random_text(3, 50)}[{short_repeat}"),
        (3, f"{intra_doc_repeat}1{intra_doc_repeat}2"),
        (4, "z" * 201),
        (5, "y" * 200),
        (6, letters[650:780]),
        (7, letters[780:]),
        (8, letters[650:]),
        (9, "ab" * 40_000),
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize("length, trigger_contexts", [(12, 2_048), (25, 2), (200, 3)])
def test_handles_partial_duplicates_with_and_without_trigger_skew(
    spark, length, trigger_contexts
):
    rng = random.Random(length)
    passages = [make_random_text(seed, 70) for seed in range(4)] + [
        "é" * 150,
        "ab " * 90,
    ]

    def sample_excerpt():
        passage = rng.choice(passages)
        return passage[rng.randrange(60) : len(passage) - rng.randrange(60)]

    rows = [
        (n, "".join(sample_excerpt() + make_random_text(n + k, k) for k in range(3)))
        for n in range(10, 50)
    ]
    assert_matches_brute_force(spark, rows, length, trigger_contexts=trigger_contexts)


def test_strip_repeats_preserves_schema_and_valid_utf8(spark):
    passage = make_random_text(1, 60)
    # The characters around the passage share a UTF-8 byte across documents, so span boundaries fall mid-character.
    texts = [f"left é{passage}ä one", f"right ũ{passage}ö two", passage, None, ""]
    rows = list(enumerate(texts, 1))
    docs_df = table(spark, rows)
    stripped_df = strip_repeats(docs_df)
    assert stripped_df.dtypes == docs_df.dtypes
    assert to_multiset(stripped_df, "doc_id", "text", "n_chars", "spans") == Counter(
        (doc_id, text, None if text is None else len(text), "mine")
        for doc_id, text in [(1, "left  one"), (2, "right  two"), (4, None), (5, "")]
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)
