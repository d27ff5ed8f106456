"""Test quality signals against a Python reference and verify the calibrated thresholds' risk bound."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, when

from fleetloom.llm import quality
from tests.llm.documents import make_edge_case_rows, make_random_text, table
from tests.support import to_multiset

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def brute_force_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + k
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_signals_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "😀",
        "&&",
        "<#>",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\u2028",
        "\u00a0",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n * 3))) for n in range(150)
    ] + make_edge_case_rows()
    half_repeated_text = " ".join(
        f"w{n}" for n in [*range(13), *range(100, 126), *range(13)]
    )
    rows += [
        (200, half_repeated_text),
        (201, half_repeated_text.replace("w100 ", "")),
        (202, "a a a a"),
    ]
    result_df = quality.evaluate_quality(
        table(spark, rows), make_labels_df(spark, [(None, 1), (9007, None)])
    )
    expected = [(doc_id, *brute_force_metrics(text or "")) for doc_id, text in rows]
    assert to_multiset(result_df, "doc_id", *METRIC_COLUMNS, "kept") == Counter(
        (*row, not row[-1]) for row in expected
    )


def test_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many trigrams, about ten pairs collide on their truncated hashes.
    text = " ".join(map(str, [*range(400_000), 7, 8, 9]))
    assert (
        quality.compute_text_signals(table(spark, [(1, text)])).first().n_repeat_words
        == 6
    )


@pytest.mark.parametrize("successes, trials", [(0, 59), (3, 200), (930, 20_000)])
def test_binomial_tail_matches_exact_probability(spark, successes, trials):
    numerator = sum(
        math.comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1)
    )
    tail_col = quality.binomial_tail(lit(successes), lit(trials), 0.05)
    (actual,) = spark.range(1).select(tail_col).first()
    assert actual == pytest.approx(float(Fraction(numerator, 20**trials)), rel=1e-9)


def test_calibrates_only_strata_with_enough_labels(spark):
    rows = [
        (n, make_random_text(n, 80).replace(" ", " | " if n % 5 == 0 else " "))
        for n in range(500)
    ]
    lang_col = when(col("doc_id") < 20, "rare").when(col("doc_id") < 260, "en")
    docs_df = table(spark, rows).withColumn("lang", lang_col)
    labels_df = make_labels_df(
        spark, [(n, int(n % 5 > 0)) for n in range(500) if n % 3] * 2
    )
    rejected_df = quality.evaluate_quality(docs_df, labels_df).filter("NOT kept")
    expected = Counter((n, "symbols_per_word") for n in range(20, 500, 5))
    assert to_multiset(rejected_df, "doc_id", "failed_rule") == expected


def test_false_rejection_rate_is_bounded_in_all_strata_when_classes_overlap(spark):
    # The signal for good documents is exponential with mean 1, so cutoff c rejects a fraction exp(-c).
    rng = random.Random(1)
    rows = [
        (n, n % 40, rng.expovariate(1 if n < 24_000 else 0.2)) for n in range(48_000)
    ]
    signals_df = spark.createDataFrame(
        rows, "doc_id bigint, stratum int, x double"
    ).withColumns(
        {"checksum": col("doc_id"), "word_chars": lit(1), "base_failed": lit(False)}
    )
    labels_df = signals_df.select(
        "doc_id", (col("doc_id") < 24_000).cast("int").alias("quality")
    )
    thresholds = quality.calibrate_thresholds(
        signals_df, labels_df, rules={"x": ("x", 1.0)}
    ).collect()
    assert len(thresholds) == 40
    assert all(0.002 < math.exp(-row.cutoffs.x) <= 0.05 for row in thresholds)


def test_handles_empty_input(spark):
    assert (
        quality.evaluate_quality(table(spark, []), make_labels_df(spark, [])).count()
        == 0
    )
