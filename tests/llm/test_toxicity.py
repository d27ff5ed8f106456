"""Test toxicity classification on held-out data. The abusive texts and slurs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetloom.llm import toxicity
from tests.llm.documents import make_edge_case_rows, make_random_text, table
from tests.support import to_multiset

TOXIC_WORDS = [["idiot", "moron", "stupid"], ["zorgling", "blathwit", "krumpf"]]


def row(doc_id):
    rng = random.Random(doc_id)
    words = make_random_text(doc_id, 100).split()
    if doc_id % 5 == 0:
        for pos in rng.sample(range(100), 3):
            words[pos] = rng.choice(TOXIC_WORDS[doc_id % 2])
    return doc_id, " ".join(words)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = table(spark, [*map(row, range(400)), *make_edge_case_rows()])
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, 0),
        (9004, None),
        (9007, 0),
        (9007, 0),
        (77_777, 1),
    ]
    labels_df = create_labels_df(
        spark, [*((n, int(n % 5 == 0)) for n in range(400)), *edge_case_labels]
    )
    return toxicity.train_toxicity_model(docs_df, labels_df)


def test_drops_held_out_documents_with_known_or_learned_toxic_words(spark, model):
    docs_df = table(spark, [*map(row, range(1_000, 1_200))])
    clean_df = toxicity.drop_toxic(docs_df, model)
    assert clean_df.dtypes == docs_df.dtypes
    assert to_multiset(clean_df, "doc_id") == to_multiset(
        docs_df.filter("doc_id % 5 > 0"), "doc_id"
    )


def test_flags_obfuscated_insults_but_not_edge_case_rows(spark, model):
    obfuscated_row = (1, f"{make_random_text(1, 97)} 1D10T, m.o.r.o.n $tup1d!")
    scored_rows = toxicity.score_toxicity(
        table(spark, [obfuscated_row, *make_edge_case_rows()]), model
    ).collect()
    assert len(scored_rows) == 1 + len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row.doc_id for row in scored_rows if row.score >= toxicity.THRESHOLD] == [1]


def test_features_match_hand_computed_values(model):
    texts = pa.array(["YOU are an 1d10t!!", "idiot a b c d e you", ""])
    features = toxicity.extract_features(
        texts, np.zeros(3, int), model.lexicon.slice(0, 0)
    )
    assert tuple(features) == toxicity.FEATURES
    assert features["insult_density"].tolist() == [1 / 4, 1 / 7, 0]
    assert features["second_person_proximity"].tolist() == [1, 0, 0]
    assert features["capital_rate"].tolist() == [3 / 15, 0, 0]
    assert features["punctuation_rate"].tolist() == [2 / 15, 0, 0]
    assert features["obfuscation_rate"].tolist() == [1 / 4, 0, 0]


def test_scores_fall_back_to_prior_with_fewer_than_two_classes(spark):
    docs_df = table(spark, [*map(row, range(3))])
    for labels in ([], [(1, 0), (2, 0)]):
        fallback_model = toxicity.train_toxicity_model(
            docs_df, create_labels_df(spark, labels)
        )
        assert [
            row.score
            for row in toxicity.score_toxicity(docs_df, fallback_model).collect()
        ] == [0] * 3


def test_fits_model_with_only_two_labels(spark):
    docs_df = table(spark, [(1, None), (2, "")])
    fitted_model = toxicity.train_toxicity_model(
        docs_df, create_labels_df(spark, [(1, 1), (2, 0)]), trees=2
    )
    assert [
        row.score for row in toxicity.score_toxicity(docs_df, fitted_model).collect()
    ] == [0.5, 0.5]


def test_handles_empty_input(spark, model):
    assert toxicity.score_toxicity(table(spark, []), model).count() == 0
