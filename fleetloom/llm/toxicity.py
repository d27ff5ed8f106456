"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration.

The features are lexicon word densities, their proximity to second-person pronouns, and the rates
of capitals, punctuation and obfuscated spellings. Apart from a short list of English insults, the
word and stem lexicons are learnt from the labels, so any language with labelled data is supported.

Extracting a document's features with a lexicon learnt from that document would leak its label and
make the trees overfit to the lexicon. Training features are therefore computed out of fold: each
fold uses the lexicon learnt from the others. One fold is also held out for calibration.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    col,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetloom.llm.batches import limit_arrow_batch_size, slice_batches
from fleetloom.llm.corpus import (
    DOCUMENT_KEY,
    join_annotations,
    select_keyed_texts,
    build_shingles,
    split_words,
)
from fleetloom.operators.barriers import parse_once
from fleetloom.runtime import checkpoint_to_scratch

THRESHOLD = 0.7
MAX_LABELLED = 20_000
MAX_TERMS = 5_000

INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum stupid trash worthless"
).split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're u ur du dich dir dein deine euch "
    "tu toi ton tes vous votre tú usted ustedes"
).split()

# Character substitutions (leetspeak) used to evade word filters.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

FEATURES = (
    "lexicon_density",
    "insult_density",
    "word_evidence",
    "stem_evidence",
    "strongest_evidence",
    "distinct_lexicon_words",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

_NUM_FOLDS = 4
_STEM_LETTERS = 5
_PROXIMITY_WORDS = 4

# A lexicon term needs a minimum precision (the fraction of its documents that are toxic) and
# minimum evidence (the log-likelihood ratio against the prior). With so many terms tested, some
# reach a ratio of a few units by chance, so a term's weight only reaches 0.5 at _EVEN_ODDS.
_MIN_PRECISION = 0.75
_MIN_EVIDENCE = 3.0
_EVEN_ODDS = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Unless trained on both classes, it has no trees and predicts ``prior``."""

    prior: float
    lexicon: pa.Table | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    trees: int = 16,
) -> ToxicityModel:
    """Train on the full text of at most ``max_labelled`` labelled documents, sampled by hash.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Other values and null ids are ignored, and
    conflicting labels resolve to toxic. Exact duplicates and most near-duplicates count once.
    """
    sample = checkpoint_to_scratch(
        _sample_labelled(docs, labels, max_labelled), "toxicity-sample"
    )
    class_counts = np.zeros((_NUM_FOLDS, 2), np.int64)
    for fold, toxic, count in sample.groupBy("fold", "toxic").count().collect():
        class_counts[fold, toxic] = count
    prior = class_counts[:, 1].sum().item() / max(1, class_counts.sum().item())
    if prior in (0, 1):
        return ToxicityModel(prior)

    lexicon = _learn_lexicon(limit_arrow_batch_size(sample), prior)
    # Use a single sorted partition so that training is deterministic across clusters.
    features_df = sample.select(
        "fold", "toxic", _feature_array(lexicon, col("fold")).alias("measures")
    )
    features_df = features_df.repartition(1).sortWithinPartitions("toxic", "measures")
    features_df = checkpoint_to_scratch(features_df, "toxicity-features").select(
        "fold",
        col("toxic").alias("label"),
        array_to_vector(col("measures")).alias("features"),
    )
    can_hold_out_fold = class_counts[0].all() and class_counts[1:].sum(axis=0).all()
    train_df = features_df.filter("fold > 0") if can_hold_out_fold else features_df
    calibration_df = (
        features_df.filter("fold = 0") if can_hold_out_fold else features_df
    )
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=3,
        maxBins=256,
        stepSize=0.2,
        minInstancesPerNode=3,
        seed=1,
    )
    gbt_model = gbt.setCheckpointInterval(-1).fit(train_df)
    isotonic = IsotonicRegression(featuresCol="margin", predictionCol="score")
    return ToxicityModel(
        prior, lexicon, gbt_model, isotonic.fit(_with_margin(gbt_model, calibration_df))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's key and a ``score`` from 0 to 1, based only on its full text.

    Null or empty text is scored normally, with all features zero. Rows are scored independently,
    without a shuffle, so duplicates get the same score.
    """
    return _with_score(select_keyed_texts(docs), model).select(*DOCUMENT_KEY, "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, with all columns, in a single scan."""
    scored = _with_score(select_keyed_texts(docs, struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _with_score(df: DataFrame, model: ToxicityModel) -> DataFrame:
    if model.trees is None:
        return df.withColumn("score", lit(model.prior))
    features = array_to_vector(_feature_array(model.lexicon, lit(_NUM_FOLDS)))
    features_df = limit_arrow_batch_size(df).withColumn("features", features)
    return model.calibration.transform(_with_margin(model.trees, features_df))


def _sample_labelled(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample ``text``, ``toxic`` and ``fold``, deduplicated by label and bottom-2 MinHash."""
    sampled_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    texts = join_annotations(
        select_keyed_texts(docs), sampled_labels, ["doc_id"], "inner"
    )
    hashes = transform(
        build_shingles(col("words"), 3), lambda shingle: xxhash64(shingle)
    )
    sketch = xxhash64(F.slice(sort_array(array_distinct(hashes)), 1, 2))
    return (
        parse_once(texts, "words", split_words(col("text")))
        .select(sketch.alias("sketch"), "toxic", "text")
        .groupBy("sketch", "toxic")
        .agg(F.min("text").alias("text"))
        .select(
            "text", "toxic", pmod("sketch", lit(_NUM_FOLDS)).cast("int").alias("fold")
        )
    )


def _learn_lexicon(sample: DataFrame, prior: float) -> pa.Table:
    """Return the top ``MAX_TERMS`` terms with their out-of-fold and full-sample evidence."""
    counts = sample.mapInArrow(
        _count_terms, "term string, fold int, toxic int, n bigint"
    )
    out_of_fold_counts = [
        F.sum(
            when((col("fold") != fold) & (col("toxic") == toxic), col("n")).otherwise(0)
        )
        for fold in range(_NUM_FOLDS + 1)
        for toxic in (0, 1)
    ]

    def compute_evidence(n_clean: Column, n_toxic: Column) -> Column:
        precision = n_toxic / (n_clean + n_toxic)
        clean_llr = when(
            n_clean > 0, n_clean * log((1 - precision) / (1 - prior))
        ).otherwise(0.0)
        llr = n_toxic * log(precision / prior) + clean_llr
        is_predictive = (n_toxic >= 2) & (
            precision >= max(_MIN_PRECISION, math.sqrt(prior))
        )
        return when(is_predictive & (llr >= _MIN_EVIDENCE), llr).otherwise(0.0)

    evidence_by_fold = array(
        *map(compute_evidence, out_of_fold_counts[0::2], out_of_fold_counts[1::2])
    )
    terms = counts.groupBy("term").agg(evidence_by_fold.alias("evidence"))
    max_evidence = array_max("evidence")
    return (
        terms.filter(max_evidence > 0)
        .orderBy(max_evidence.desc(), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )


def _feature_array(lexicon: pa.Table, fold: Column) -> Column:
    """Return the ``FEATURES`` of ``text`` as an array, using the lexicon that excludes ``fold``."""

    def compute_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        chunks = []
        for batch in slice_batches([pa.record_batch({"text": texts, "fold": folds})]):
            features = extract_features(
                batch["text"], batch["fold"].to_numpy(), lexicon
            )
            chunks.append(
                np.column_stack([features[name] for name in FEATURES]).ravel()
            )
        vectors = pa.FixedSizeListArray.from_arrays(
            np.concatenate(chunks), len(FEATURES)
        )
        return vectors.cast(pa.list_(pa.float64()))

    return arrow_udf(compute_features, "array<double>")("text", fold)


def _with_margin(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).withColumn(
        "margin", vector_to_array(col("rawPrediction"))[1]
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on whitespace and return per-token text indices, token ids and the vocabulary."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_non_empty = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_non_empty)
    return text_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary


def _normalize_tokens(tokens: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lower-case, trim punctuation and deobfuscate. Return the words and an obfuscation mask."""
    words = pc.utf8_trim(
        pc.utf8_lower(tokens), "!\"#%&'()*+,-./:;<=>?[]_`{|}~¡¿«»“”„‘’…"
    )
    words = pc.utf8_rtrim(words, "$@.,")
    is_obfuscated = pc.match_substring_regex(words, r"[013457@$*._-]\pL")
    deobfuscated = pc.replace_substring_regex(words.filter(is_obfuscated), "[*._-]", "")
    for symbol, letter in LOOKALIKES.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    return pc.replace_with_mask(words, is_obfuscated, deobfuscated), is_obfuscated


def _stems(words: pa.Array) -> pa.Array:
    """Return each word's prefix, with a trailing space so that stems never collide with words."""
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS), "", " "
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each word and stem, per fold and label."""
    for batch in slice_batches(batches):
        text_indices, token_ids, vocabulary = _tokenize(batch["text"])
        group_ids = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        words, _ = _normalize_tokens(vocabulary)
        for terms in (words.dictionary_encode(), _stems(words).dictionary_encode()):
            token_term_ids = terms.indices.to_numpy()[token_ids].astype(np.int64)
            term_id, text_index = np.divmod(
                np.unique_counts(token_term_ids * len(batch) + text_indices).values,
                len(batch),
            )
            keys, counts = np.unique_counts(
                term_id * 2 * _NUM_FOLDS + group_ids[text_index]
            )
            term_id, group_id = np.divmod(keys, 2 * _NUM_FOLDS)
            fold, toxic = np.divmod(group_id.astype(np.int32), 2)
            columns = {
                "term": terms.dictionary.take(term_id),
                "fold": fold,
                "toxic": toxic,
            }
            yield pa.record_batch(columns | {"n": counts})


def extract_features(
    texts: pa.Array, folds: np.ndarray, lexicon: pa.Table
) -> dict[str, np.ndarray]:
    """Compute the ``FEATURES`` of each text, using the lexicon evidence indexed by ``folds``."""
    text_indices, token_ids, vocabulary = _tokenize(texts)
    words, is_obfuscated = _normalize_tokens(vocabulary)
    evidence = (
        pc.list_flatten(lexicon["evidence"]).to_numpy().reshape(-1, _NUM_FOLDS + 1)
    )
    term_weights = (evidence > 0) / (1 + np.exp(_EVEN_ODDS - evidence))
    term_weights = np.vstack([term_weights, np.zeros(_NUM_FOLDS + 1)])

    def map_to_tokens(vocabulary_values: pa.Array) -> np.ndarray:
        return vocabulary_values.to_numpy(zero_copy_only=False)[token_ids]

    def sum_by_text(token_values: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_indices, token_values, len(texts))

    def lookup_weights(terms: pa.Array) -> np.ndarray:
        return term_weights[
            map_to_tokens(pc.index_in(terms, lexicon["term"]).fill_null(-1)),
            folds[text_indices],
        ]

    def count_matches(pattern: str) -> np.ndarray:
        return sum_by_text(map_to_tokens(pc.count_substring_regex(vocabulary, pattern)))

    is_insult = map_to_tokens(pc.is_in(words, pa.array(INSULTS)))
    word_weights = lookup_weights(words)
    stem_weights = lookup_weights(_stems(words))
    weights = np.maximum(is_insult, np.maximum(word_weights, stem_weights))
    hits = np.flatnonzero(weights)
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, text_indices[hits], weights[hits])
    hit_word_ids = map_to_tokens(words.dictionary_encode().indices)[hits]
    first_hits = hits[
        np.unique(text_indices[hits] * len(words) + hit_word_ids, return_index=True)[1]
    ]

    is_second_person = map_to_tokens(pc.is_in(words, pa.array(SECOND_PERSON)))
    near_second_person = np.zeros(len(text_indices), bool)
    for offset in range(1, _PROXIMITY_WORDS + 1):
        same_text = text_indices[offset:] == text_indices[:-offset]
        near_second_person[offset:] |= is_second_person[:-offset] & same_text
        near_second_person[:-offset] |= is_second_person[offset:] & same_text

    n_words = np.maximum(sum_by_text(None), 1)
    n_characters = np.maximum(sum_by_text(map_to_tokens(pc.utf8_length(vocabulary))), 1)
    return {
        "lexicon_density": sum_by_text(weights) / n_words,
        "insult_density": sum_by_text(is_insult) / n_words,
        "word_evidence": sum_by_text(word_weights) / n_words,
        "stem_evidence": sum_by_text(stem_weights) / n_words,
        "strongest_evidence": max_weights,
        "distinct_lexicon_words": np.bincount(
            text_indices[first_hits], weights[first_hits], len(texts)
        ),
        "second_person_rate": sum_by_text(is_second_person) / n_words,
        "second_person_proximity": sum_by_text(weights * near_second_person)
        / np.maximum(sum_by_text(weights), 1),
        "capital_rate": count_matches(r"\p{Lu}") / n_characters,
        "punctuation_rate": count_matches(r"[\pP\pS]") / n_characters,
        "exclamation_rate": count_matches("[!?]") / n_words,
        "obfuscation_rate": sum_by_text(map_to_tokens(is_obfuscated)) / n_words,
    }
