"""Test token IDs and prefix token counts against the tokenizers library."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetloom.llm import tokens
from fleetloom.llm.bpe import read_vocabulary
from tests.llm.documents import make_edge_case_rows, make_random_text, table

EDGE_CASE_FRAGMENTS = [
    *"a the ing aaaa R E 's 're 'll 'VE ' İ ß Σ é 1 ٣ ½ ! !! 中 😀 <| > </w>".split(),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
    *(
        " ",
        "\n",
        "\u00a0",
        "\x1c",
        "\x00",
        "e\u0301",
        "\u0338",
        "\u212a",
        "\u1100\u1161",
    ),
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    ).map("".join)
)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokens.BatchEncoder(read_vocabulary())


def assert_token_counts_match_library(encoder, reference_encode, texts):
    ids, offsets = encoder.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        *map(reference_encode, texts)
    ]
    texts = [encoder.composed(text) for text in texts]
    counts, offsets = encoder.count_prefixes(texts)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert counts[start:end].tolist() == [
            len(reference_encode(text[:k])) for k in range(len(text) + 1)
        ]


@given(TEXTS.filter(bool))
@settings(deadline=None, max_examples=300)
def test_small_batches_match_reference(encoder, library, texts):
    assert_token_counts_match_library(encoder, library, texts)


def test_large_batch_matches_reference(encoder, library):
    rng = random.Random(1)
    mixed_texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=12)) for _ in range(300)]
    char_runs = [char * n for char in "ae.!-" for n in range(1, 40)]
    assert_token_counts_match_library(
        encoder,
        library,
        [*mixed_texts, *char_runs, *(make_random_text(n, 20) for n in range(60))],
    )


def test_chunked_texts_match_reference(encoder, library, monkeypatch):
    monkeypatch.setattr(tokens, "PART_CHARACTERS", 7)
    rng = random.Random(2)
    assert_token_counts_match_library(
        encoder,
        library,
        ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=k)) for k in range(60)],
    )


def test_very_long_words_match_reference(encoder, library):
    texts = ["a" * 50_000, make_random_text(1, 5_000).replace(" ", "")]
    assert encoder.encode(texts)[0].tolist() == library(" ".join(texts))


def test_counts_tokens_in_edge_case_rows(spark, library):
    rows = make_edge_case_rows()
    indexed_rows = tokens.index_prefixes(table(spark, rows)).collect()
    expected = [
        (n, len((text or "").encode()), len(library(text or ""))) for n, text in rows
    ]
    assert [(row.doc_id, row.n_bytes, row.n_tokens) for row in indexed_rows] == expected
    assert all(len(row.prefix_tokens) == len(row.text) + 1 for row in indexed_rows)


def test_stored_prefix_index_supports_token_budget_queries(spark, library, tmp_path):
    text = "Understanding isn't 😀 straightforward"
    budgets = range(9)
    counts = [len(library(text[:k])) for k in range(len(text) + 1)]
    assert counts != sorted(counts)
    tokens.index_prefixes(table(spark, [(1, text)])).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    longest_prefixes = [
        text[: max(k for k, n in enumerate(counts) if n <= budget)]
        for budget in budgets
    ]
    assert (
        list(index_df.select(*map(tokens.truncated_to, budgets)).first())
        == longest_prefixes
    )
    actual_counts = index_df.select(*map(tokens.tokens_in_prefix, (-1, 7, 999))).first()
    assert list(actual_counts) == [0, counts[7], counts[-1]]


def test_handles_empty_input(spark):
    assert tokens.index_prefixes(table(spark, [])).count() == 0


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
