"""Test that filtering documents by key gives the same result with broadcast and shuffle joins."""

import pytest

from fleetloom.llm import corpus
from tests.llm.documents import make_edge_case_rows, table
from tests.support import to_multiset


@pytest.mark.parametrize("limit", [None, "BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_keys_are_broadcast_only_within_size_limits(
    spark, configure, monkeypatch, capsys, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if limit:
        monkeypatch.setattr(corpus, limit, 1)
    docs_df = table(spark, make_edge_case_rows())
    predicate = "doc_id IS NULL OR doc_id = 9007"
    keys_df = corpus.select_keyed_texts(docs_df.filter(predicate))
    filtered_df = corpus.exclude_documents(docs_df, keys_df)
    filtered_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (limit is None)
    assert to_multiset(filtered_df) == to_multiset(docs_df.filter(f"NOT ({predicate})"))
    assert to_multiset(corpus.select_documents(docs_df, keys_df)) == to_multiset(
        docs_df.filter(predicate)
    )
