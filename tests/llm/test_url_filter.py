"""Tests for URL rules on handwritten cases, and for the trained model against an exact fit. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatecast.llm.queries import URL_RULES
from gatecast.llm.url_filter import (
    fit_url_model,
    hash_ngrams,
    extract_host_and_path,
    classify_urls,
)
from tests.llm.corpus import VOCABULARY, collect_by_id, make_dataframe
from tests.support import assert_same_rows, fit_reference_logistic, sigmoid

BUCKETS = 1024
LABELLED_URL_SCHEMA = "url string, verdict string"
PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    topics = {"block": ["casino", "pills"], "allow": ["garden", "museum", "news"]}
    return [
        (
            f"http://{rng.choice(VOCABULARY)}{rng.choice(topics[verdict])}.test/{rng.randrange(999)}",
            verdict,
        )
        for verdict in rng.choices(list(topics), k=count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "block"),
        ("http://news.test/", None),
        ("http://news.test/", "maybe"),
    ]
    return fit_url_model(
        make_dataframe(
            spark, generate_labelled_urls(20, 300) + invalid_rows, LABELLED_URL_SCHEMA
        ),
        BUCKETS,
        penalty=1e-3,
    )


def test_model_matches_reference_logistic_regression(spark, model):
    train_df = make_dataframe(
        spark, generate_labelled_urls(20, 300), LABELLED_URL_SCHEMA
    )
    rows = train_df.select(
        hash_ngrams(*extract_host_and_path(F.col("url")), BUCKETS), "verdict"
    ).collect()
    matrix = np.array(
        [
            [*np.bincount(buckets, minlength=BUCKETS) / len(buckets) ** 0.5, 1]
            for buckets, _ in rows
        ]
    )
    penalties = np.r_[np.full(BUCKETS, 1e-3 * len(rows)), 0]
    reference_weights = fit_reference_logistic(
        matrix, [verdict == "block" for _, verdict in rows], penalties
    )
    probabilities = sigmoid(matrix @ [*model.weights, model.intercept])
    assert probabilities == pytest.approx(
        sigmoid(matrix @ reference_weights), abs=0.005
    )


def test_classifies_unseen_urls_without_python_udfs(spark, model, capsys):
    urls, verdicts = zip(*generate_labelled_urls(21, 200))
    classified_df = classify_urls(
        make_dataframe(spark, enumerate(urls), PAGE_SCHEMA),
        make_dataframe(spark, [], RULE_SCHEMA),
        model,
    )
    assert_same_rows(
        classified_df.select("page_id", "verdict"), list(enumerate(verdicts))
    )
    classified_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = {
        "https://casino.ORG/Es/?q=/x": ("casino.org", "/Es/", "org/", "allow"),
        "x://a.b.example.org/es/1#/y": (
            "a.b.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://com/de/http://org/\n": ("com", "/de/http://org/\n", "com/de/", "block"),
        "http://Écasino.org?x=/": ("Écasino.org", "", None, "block"),
        "http://garden.com:80/de/": ("garden.com:80", "/de/", None, "allow"),
        "http://tie.test/x": ("tie.test", "/x", "tie.test", "block"),
    }
    edge_case_rules = [
        ("TIE.test", None, "block"),
        ("tie.test", "", "allow"),
        (None, "/", "block"),
        ("org", "/Es/", None),
    ]
    classified_df = classify_urls(
        make_dataframe(spark, enumerate(cases), PAGE_SCHEMA),
        make_dataframe(spark, URL_RULES + edge_case_rules, RULE_SCHEMA),
        model,
    )
    assert_same_rows(
        classified_df.drop("score"),
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )


def test_handles_edge_case_rows(spark):
    baseline_model = fit_url_model(
        make_dataframe(spark, [], LABELLED_URL_SCHEMA), BUCKETS
    )
    rules_df = make_dataframe(spark, URL_RULES, RULE_SCHEMA)
    long_url = "http://" + "a." * 100_000 + "com/de/" + "é" * 100_000
    pages_df = make_dataframe(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "example.org/es/"),
            (None, long_url),
            (None, long_url),
        ],
        PAGE_SCHEMA,
    )
    classified_df = classify_urls(pages_df, rules_df, baseline_model)
    rows = collect_by_id(classified_df)
    assert [tuple(rows[page_id])[1:] for page_id in (1, 2, 3)] == [
        ("", "", None, "allow", 0.5)
    ] * 3
    assert rows[None].rule == "com/de/" and classified_df.count() == 5
    assert classify_urls(pages_df.limit(0), rules_df, baseline_model).count() == 0
