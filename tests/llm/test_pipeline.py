"""Test the corpus pipeline on synthetic cases and the predefined queries on sample data."""

import random
import zlib

import pytest
from pyspark.sql.functions import avg, expr

import corpus_pipeline
from fleetloom.llm import queries
from fleetloom.runtime import checkpoint_to_scratch
from tests.llm.documents import make_edge_case_rows, make_random_text, table
from tests.support import to_multiset

TOXIC, COPY, NEAR_COPY, QUOTING, QUOTED, LEAKING = range(1_001, 1_007)


def make_toxic_text(seed):
    """Generate synthetic toxic text by appending three insults to random words."""
    return f"{make_random_text(seed, 60)} {' '.join(random.Random(seed).choices(['idiot', 'scum'], k=3))}"


def write_tables(spark, data_dir, documents, labels, benchmark):
    table(spark, documents).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(benchmark, "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    passage = make_random_text(2_001, 60)
    item_text = make_random_text(2_002, 20)
    long_text = make_random_text(2_003, 5_000)
    labelled_rows = [
        (n, make_toxic_text(n) if n < 20 else make_random_text(n, 63))
        for n in range(100)
    ]
    injected_rows = [
        (1_000, long_text),
        (TOXIC, make_toxic_text(TOXIC)),
        (COPY, long_text),
        (NEAR_COPY, f"{long_text} postscript"),
        (QUOTING, f"{make_random_text(QUOTING, 40)}:{passage}"),
        (QUOTED, f"{passage}.{make_random_text(QUOTED, 40)}"),
        (LEAKING, f"{make_random_text(LEAKING, 40)} {item_text}"),
    ]
    labels = [(n, int(n < 20)) for n in range(100)]
    data_dir = write_tables(
        spark,
        tmp_path,
        labelled_rows + injected_rows + make_edge_case_rows(),
        labels,
        [(1, item_text)],
    )

    docs_df, dropped_ids_by_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        [],
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = checkpoint_to_scratch(stage(spark, docs_df, data_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage.append(
            {
                doc_id
                for (doc_id,) in to_multiset(docs_df, "doc_id")
                - to_multiset(filtered_df, "doc_id")
            }
        )
        docs_df = filtered_df
    blank_or_duplicate_ids = {9002, 9003, None, 9007}
    duplicate_ids = {COPY, NEAR_COPY, *blank_or_duplicate_ids}
    assert dropped_ids_by_stage == [
        {*range(20), TOXIC},
        duplicate_ids,
        set(),
        {LEAKING},
    ]
    text_by_id = dict(docs_df.select("doc_id", "text").collect())
    assert [text_by_id[QUOTING], text_by_id[QUOTED]] == [
        f"{make_random_text(QUOTING, 40)}:",
        f".{make_random_text(QUOTED, 40)}",
    ]
    assert all(
        text_by_id[doc_id] == text
        for doc_id, text in [*labelled_rows[20:], injected_rows[0]]
    )
    assert to_multiset(
        pack(spark, docs_df, data_dir).filter("piece = 0"), "doc_id"
    ) == to_multiset(docs_df, "doc_id")


def test_empty_inputs_produce_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count()
        == 0
    )


def test_one_third_of_labels_is_held_out_from_training(spark, sample_dir):
    all_ids = to_multiset(spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id")
    training_ids = {(n,) for (n,) in all_ids if zlib.crc32(str(n).encode()) % 3 != 1}
    assert (
        to_multiset(queries.training_labels(spark, sample_dir), "doc_id").keys()
        == training_ids
    )


@pytest.mark.parametrize(
    "query, judged, right, least",
    [
        (queries.toxicity_scores, "held_out", "predicted = toxic", 0.95),
        (
            queries.quality_verdicts,
            "tolerance > 0 AND n_words >= 50",
            "int(kept) = quality",
            0.98,
        ),
    ],
)
def test_predictions_meet_minimum_accuracy_on_sample_labels(
    spark, sample_dir, query, judged, right, least
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    eval_df = query(spark, sample_dir).join(labels_df, "doc_id").filter(judged)
    assert eval_df.agg(avg(expr(f"int({right})"))).first()[0] >= least
