"""URL filtering: explicit rules first, then a logistic regression on hashed character n-grams."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetloom.llm.corpus import lower_ascii, null_to_empty
from fleetloom.operators.barriers import parse_once
from fleetloom.runtime import scratch_path, checkpoint_to_scratch

GRAM_LENGTHS = (3, 4, 5)
HASHED_FEATURES = 1 << 16

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def train_url_model(
    labelled_urls: DataFrame, max_rows_per_class: int = 5_000, reg_param: float = 1e-4
) -> LogisticRegressionModel | None:
    """Train on a table of ``url`` and ``blocked`` (1 or 0), with balanced class weights.

    At most ``max_rows_per_class`` distinct URLs per class are used, sampled by hash. Rows with
    a null are ignored. Return None unless both classes are present.
    """
    valid_urls = (
        labelled_urls.select("url", col("blocked").cast("double")).dropna().distinct()
    )
    allowed, blocked = (
        valid_urls.filter(col("blocked") == label)
        .orderBy(xxhash64("url"))
        .limit(max_rows_per_class)
        for label in (0, 1)
    )
    sample = checkpoint_to_scratch(allowed.union(blocked), "labelled-urls")
    total, n_blocked = sample.agg(count("*"), count_if(col("blocked") == 1)).first()
    if n_blocked in (0, total):
        return None
    weight = when(col("blocked") == 1, total / n_blocked).otherwise(
        total / (total - n_blocked)
    )
    regression = LogisticRegression(
        labelCol="blocked",
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=30,
    )
    model = regression.fit(
        _with_features(_with_host_and_path(sample)).withColumn("weight", weight)
    )
    # Save and reload the model to drop its training summary. The summary references the session,
    # which cannot be serialised for tasks once it has observed any metrics.
    model.save(path := scratch_path(labelled_urls.sparkSession, "url-model"))
    return LogisticRegressionModel.load(path)


def classify_urls(
    pages: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model ``score``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lower-cased,
    and the path from there to ``?`` or ``#``. The longest matching rule applies; ties are broken
    by the longer host, then in favour of blocking. If no rule matches, a URL is blocked when it
    scores at least ``threshold``. A null URL or one without ``://`` has an empty host and path and
    scores 0, as does every URL when ``model`` is None. Rows are classified independently, without
    a shuffle, so duplicates get the same verdict.
    """
    df = _with_host_and_path(pages.select("page_id", "url"))
    score = lit(0.0)
    if model is not None:
        df = model.transform(_with_features(df))
        is_empty = concat("host", "path") == ""
        score = when(is_empty, 0.0).otherwise(vector_to_array(col("probability"))[1])
    matched_rule = _longest_matching_rule(rules)
    model_verdict = when(col("score") >= threshold, "block").otherwise("allow")
    return df.withColumn("score", score).select(
        *("page_id", "host", "path"),
        matched_rule["rule"].alias("rule"),
        coalesce(matched_rule["verdict"], model_verdict).alias("verdict"),
        "score",
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return parse_once(parse_once(df, "host", lower_ascii(host)), "path", path)


def _with_features(df: DataFrame) -> DataFrame:
    ngrams = [
        _char_ngrams(col_name, length)
        for col_name in ("host", "path")
        for length in GRAM_LENGTHS
    ]
    hashing_tf = HashingTF(numFeatures=HASHED_FEATURES, binary=True)
    hashing_tf.setParams(inputCol="grams", outputCol="seen")
    hashed = hashing_tf.transform(df.withColumn("grams", concat(*ngrams)))
    return Normalizer(inputCol="seen", outputCol="features").transform(hashed)


def _char_ngrams(col_name: str, length: int) -> Column:
    """Return a column's overlapping n-grams, with boundary markers, each prefixed with its name."""
    padded = concat(lit("^"), lower(col_name), lit("$"))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
    return transform(ngrams, lambda ngram: concat(lit(col_name), ngram))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=precedence, reverse=True)
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
