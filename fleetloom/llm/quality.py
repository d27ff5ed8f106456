"""Quality filters with thresholds calibrated to bound the false rejection rate.

All thresholds are scaled together over a fixed grid of tolerances. In each stratum, each tolerance
is evaluated on labelled documents with an exact binomial test of the null hypothesis that it
rejects more than ``risk`` of the good documents. The rejection sets are nested, so sequential
testing needs no extra error budget; a Bonferroni correction is applied across strata. With
probability ``confidence``, every certified tolerance in every stratum therefore meets the risk
bound, whichever is selected (Angelopoulos et al., "Learn then Test", 2021). Only built-in Spark
functions are used.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetloom.llm.corpus import WORD, join_annotations, select_keyed_texts, split_words
from fleetloom.operators.barriers import parse_once
from fleetloom.runtime import checkpoint_to_scratch

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"

# Each rule's metric, as a SQL expression over the signals, and its baseline threshold.
RULES = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.1),
    "duplicate_line_share": ("try_divide(n_dup_lines, n_lines)", 0.3),
    "repeated_word_share": ("try_divide(n_repeat_words, n_words)", 0.2),
    "mean_word_length": ("try_divide(word_chars, n_words)", 10.0),
    "words_per_character": ("try_divide(n_words, word_chars)", 1 / 3),
}

# Candidate multipliers applied to all baseline thresholds, ordered from lenient to strict.
TOLERANCES = tuple(2 ** (step / 4) for step in range(20, -9, -1))

Rules = Mapping[str, tuple[str, float]]

# Enough bits for any array index.
_POSITION_BITS = 31


def compute_text_signals(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return each row's key, ``stratum`` and the counts used by the rules, without shuffling text.

    ``word_chars`` counts code points in words; ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line; ``n_repeat_words`` counts words covered by a repeated trigram. ``base_failed``
    flags texts that are too short or mostly repetition. Null and empty texts have all-zero counts
    and fail.
    """
    df = select_keyed_texts(docs, col(stratum_col).alias("stratum"))
    words, text = col("words"), col("text")
    df = parse_once(df, "words", split_words(text))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    df = df.withColumns({"lines": lines, "tags": _window_sort_keys(words)})
    df = parse_once(df, "windows", _candidate_windows(words, col("tags")))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
    }
    signals = df.select(
        "doc_id",
        "checksum",
        "stratum",
        *(expr.cast("bigint").alias(name) for name, expr in counts.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return signals.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_thresholds(
    signals: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Rules = RULES,
) -> DataFrame:
    """Select the best certified tolerance per stratum, omitting strata that have none.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values are ignored.
    Only documents that pass the base rules are used. Duplicate texts are not independent samples,
    so they count once, and as good if any copy is labelled good. The certified tolerance with the
    fewest misclassifications is selected, with ties going to the most lenient.
    """
    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    labelled_texts = (
        signals.filter(~col("base_failed"))
        .join(valid_labels.distinct(), "doc_id")
        .groupBy(
            "stratum",
            "checksum",
            "word_chars",
            _min_passing_tolerance(rules).alias("severity"),
        )
        .agg((F.max("quality") == 1).alias("good"))
    )
    is_good = col("good")
    is_rejected = col("severity") > col("tolerance")
    error_counts = (
        labelled_texts.withColumn("tolerance", explode(lit(list(TOLERANCES))))
        .groupBy("stratum", "tolerance")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )
    error_counts = checkpoint_to_scratch(error_counts, "rungs")
    num_strata = max(1, error_counts.count() // len(TOLERANCES))
    p_value = binomial_tail(col("good_rejected"), col("n_good"), risk)
    with_p_values = error_counts.withColumn("p_value", p_value)
    certified = with_p_values.filter(col("p_value") <= (1 - confidence) / num_strata)
    rank_window = Window.partitionBy("stratum").orderBy(
        col("good_rejected") + col("bad_kept"), desc("tolerance")
    )
    best_tolerances = certified.withColumn(
        "place", row_number().over(rank_window)
    ).filter("place = 1")
    thresholds = (
        (col("tolerance") * baseline).alias(name)
        for name, (_, baseline) in rules.items()
    )
    return best_tolerances.drop("place").withColumn("cutoffs", struct(*thresholds))


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Rules = RULES,
) -> DataFrame:
    """Return each row's signals, stratum ``tolerance``, first ``failed_rule`` and ``kept`` flag.

    Null is treated as its own stratum. If a stratum has too few good labels to certify a tolerance,
    only the base rules apply. Duplicate rows each get the same result.
    """
    signals = checkpoint_to_scratch(compute_text_signals(docs, stratum_col), "signals")
    thresholds = calibrate_thresholds(signals, labels, risk, confidence, rules)
    with_tolerance = join_annotations(
        signals, thresholds.select("stratum", "tolerance"), ["stratum"]
    )
    failures = (
        when(F.expr(metric) / baseline > col("tolerance"), name)
        for name, (metric, baseline) in rules.items()
    )
    evaluated = with_tolerance.withColumn("failed_rule", coalesce(*failures))
    return evaluated.withColumn(
        "kept", ~col("base_failed") & col("failed_rule").isNull()
    )


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial CDF at ``successes``, or 1 if it is not below the mean."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term, log_total = acc["term"], acc["total"]
        log_total = greatest(log_term, log_total) + log1p(
            exp(-F.abs(log_term - log_total))
        )
        log_term = (
            log_term
            + log((trials - k) / (k + 1))
            + math.log(probability / (1 - probability))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    # Accumulate in log space because the first terms underflow in large strata.
    initial = struct(
        (trials * math.log1p(-probability)).alias("term"), lit(-math.inf).alias("total")
    )
    result = aggregate(sequence(lit(0), successes), initial, add_term)
    return when(successes < trials * probability, exp(result["total"])).otherwise(1.0)


def _min_passing_tolerance(rules: Rules) -> Column:
    """Return the minimum tolerance at which a document passes every rule."""
    return greatest(
        lit(0.0), *(F.expr(metric) / baseline for metric, baseline in rules.values())
    )


def _window_sort_keys(words: Column) -> Column:
    """Return sorted keys, one per trigram: a partial hash in the high bits, position in the low bits.

    Integers sort much faster than strings, and the hashes rule out most trigrams as duplicates.
    """

    def build_sort_key(word: Column, position: Column) -> Column:
        trigram_hash = xxhash64(
            word, get(words, position + 1), get(words, position + 2)
        )
        return shiftleft(trigram_hash, _POSITION_BITS).bitwiseOR(position)

    return sort_array(transform(words, build_sort_key))


def _candidate_windows(words: Column, sort_keys: Column) -> Column:
    """Return the text and position of trigrams that share a hash, sorted so duplicates are adjacent.

    The last two windows of a text have fewer than three words, so they never match another.
    """

    def has_duplicate_hash(sort_key: Column, index: Column) -> Column:
        adjacent_hashes = (
            shiftright(get(sort_keys, index + offset), _POSITION_BITS)
            for offset in (-1, 1)
        )
        return shiftright(sort_key, _POSITION_BITS).isin(*adjacent_hashes)

    def decode_window(sort_key: Column) -> Column:
        position = sort_key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        trigram = concat_ws(
            " ", *(get(words, position + offset) for offset in range(3))
        )
        return struct(trigram.alias("gram"), position.alias("at"))

    return sort_array(transform(F.filter(sort_keys, has_duplicate_hash), decode_window))


def _count_words_in_repeats(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window["gram"] == prev_window["gram"]) | (
            window["gram"] == next_window["gram"]
        )

    covered_positions = transform(
        F.filter(windows, is_duplicate), lambda w: sequence(w["at"], w["at"] + 2)
    )
    return size(array_distinct(flatten(covered_positions)))
