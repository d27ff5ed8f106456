"""Test URL rules on hand-written cases and model accuracy on held-out data. All URLs are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, lit

from fleetloom.llm.urls import UrlRule, classify_urls, train_url_model
from tests.llm.documents import make_random_text
from tests.support import to_multiset

RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def create_labelled_urls_df(spark, page_ids):
    def make_row(page_id):
        rng = random.Random(page_id)
        blocked = int(page_id % 4 == 0)
        topic = rng.choice(
            ("casino pills betting" if blocked else "news wiki garden").split()
        )
        site_name = make_random_text(page_id, 1)
        url = rng.choice(
            [
                f"{site_name}{topic}.test/{page_id}",
                f"www.{site_name}.test/{topic}-{page_id}",
            ]
        )
        return page_id, f"https://{url}", blocked

    return spark.createDataFrame(
        [*map(make_row, page_ids)], "page_id bigint, url string, blocked int"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(create_labelled_urls_df(spark, range(300)))


def test_classifies_held_out_urls_from_lexical_features(spark, model):
    held_out_df = create_labelled_urls_df(spark, range(1_000, 1_400))
    predictions = classify_urls(held_out_df, model).collect()
    assert (
        sum((row.verdict == "block") == (row.page_id % 4 == 0) for row in predictions)
        >= 392
    )


def test_parses_edge_case_urls_and_applies_rules(spark, model):
    cases = {
        "X://M.Example.NET/en/A?x=/de/#y": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://net/": ("net", "/", "net/", "block"),
        "https://casino.org/fr/pills": ("casino.org", "/fr/pills", "org/fr/", "allow"),
        "https://news.example.com/de/#a": (
            "news.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "https://news.net": ("news.net", "", None, "allow"),
        "https://news.net:80/": ("news.net:80", "/", None, "allow"),
        "x://ÄWiki\n?u=http://b.net/": ("Äwiki\n", "", None, "allow"),
        "https://a.net/" + "é" * 50_000: ("a.net", "/" + "é" * 50_000, "net/", "block"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = spark.createDataFrame(
        [(None, url) for url in cases] * 2, "page_id bigint, url string"
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "features", "score", "rule"], lit("mine"))
    )
    actual = to_multiset(
        classify_urls(pages_df, model, RULES), "host", "path", "rule", "verdict"
    )
    assert actual == Counter([*cases.values()] * 2)


def test_falls_back_to_rules_with_fewer_than_two_classes(spark):
    pages_df = create_labelled_urls_df(spark, range(8))
    assert train_url_model(pages_df.filter("blocked = 1")) is None
    assert train_url_model(pages_df.limit(0)) is None
    assert to_multiset(classify_urls(pages_df, None), "verdict") == Counter(
        {("allow",): 8}
    )


def test_model_works_in_session_with_observed_metrics(spark, model):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert (
        len(classify_urls(create_labelled_urls_df(spark, range(3)), model).collect())
        == 3
    )


def test_handles_empty_input(spark, model):
    assert classify_urls(create_labelled_urls_df(spark, []), model, RULES).count() == 0
