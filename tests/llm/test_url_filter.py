"""Test URL rule matching, and check the character Markov models against a reference implementation and held-out URLs."""

import math
import random
from collections import Counter, defaultdict

import pytest

from learntrail.llm import jobs
from learntrail.llm.tables import read_corpus_table
from learntrail.llm.url_filter import (
    ALLOW,
    BLOCK,
    CharacterMarkovModels,
    Rule,
    classify_urls,
)
from tests.llm.support import with_colliding_columns

# Synthetic URLs with their expected host, path and matching rule.
CASES = [
    (
        "https://M.Example.NET/en/1?x=/de/#y",
        "m.example.net",
        "/en/1",
        "example.net/en/",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/"),
    ("http://example.net?next=/en/", "example.net", "", None),
    ("http://net/", "net", "/", "net/"),
    ("http://planet/", "planet", "/", None),
    (
        "http://example.com/de/a://b.org/fr/",
        "example.com",
        "/de/a://b.org/fr/",
        "example.com/de/",
    ),
    ("http://example.com:80/de/", "example.com:80", "/de/", None),
    ("x://É.org/fr/\nline#", "É.org", "/fr/\nline", "org/fr/"),
    ("http://a.org/" + "fr/" * 200_000, "a.org", "/" + "fr/" * 200_000, "org/fr/"),
    ("example.net/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def make_pages(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, url string").coalesce(2)
    )


def test_rule_matching_on_edge_case_urls(spark):
    rows = [(page_id, case[0]) for page_id, case in enumerate(CASES)]
    classified = classify_urls(
        make_pages(spark, [*rows, *rows, (None, None)]), jobs.URL_RULES
    ).collect()
    rows_by_id = {row.page_id: row for row in classified}
    assert [rows_by_id[page_id][1:4] for page_id in range(len(CASES))] == [
        case[1:] for case in CASES
    ]
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in jobs.URL_RULES}
    for row in rows_by_id.values():
        assert row.verdict == verdict_by_rule.get(
            row.rule, BLOCK if row.block_probability > 0.5 else ALLOW
        )
    assert len(classified) == 2 * len(CASES) + 1


def test_classifies_every_sample_page(spark, small_dir):
    assert (
        jobs.url_filter(spark, small_dir).count()
        == read_corpus_table(spark, small_dir, "pages").count()
    )


def test_scores_match_reference_markov_model(spark):
    train_rows = [
        ("abab.c", ALLOW),
        ("abc/ab", ALLOW),
        ("cc.ba", BLOCK),
        ("bca", BLOCK),
    ]

    def get_ngrams(url):
        padded = f"^^{url}$"
        return [(padded[i - 2 : i], padded[i]) for i in range(2, len(padded))]

    def log_likelihood(url, verdict):
        counts_by_context = defaultdict(Counter)
        for context, symbol in (
            ngram
            for train_url, label in train_rows
            if label == verdict
            for ngram in get_ngrams(train_url)
        ):
            for start in range(3):
                counts_by_context[context[start:]][symbol] += 1
        total = 0.0
        for context, symbol in get_ngrams(url):
            prob = 1 / 42
            for counts in filter(
                None, (counts_by_context[context[start:]] for start in (2, 1, 0))
            ):
                prob = (counts[symbol] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
            total += math.log(prob)
        return total

    models = CharacterMarkovModels.fit(
        spark.createDataFrame(train_rows, "url string, verdict string").coalesce(1),
        order=2,
    )
    urls = ["abab", "zcc.b", ""]
    actual = dict(
        models.score(make_pages(spark, list(enumerate(urls))))
        .select("url", "score")
        .collect()
    )
    expected = {
        url: (log_likelihood(url, BLOCK) - log_likelihood(url, ALLOW)) / (len(url) + 1)
        for url in urls
    }
    assert actual == pytest.approx(expected)


def test_model_trained_on_rule_labels_generalizes_to_unseen_domains(spark):
    rng = random.Random(0)
    keywords = {
        BLOCK: ["casino", "pills", "win-big", "xxx"],
        ALLOW: ["library", "school", "garden", "museum"],
    }
    labels = [rng.choice([ALLOW, BLOCK]) for _ in range(600)]
    rows = [
        (
            page_id,
            f"https://{''.join(rng.choices(keywords[label], k=2))}.{'test' if page_id < 200 else label}/{page_id}",
        )
        for page_id, label in enumerate(labels)
    ]
    unmatched = (
        classify_urls(
            make_pages(spark, rows), [Rule(label, label, "/") for label in keywords]
        )
        .filter("rule IS NULL")
        .collect()
    )
    assert len(unmatched) == 200
    assert sum(row.verdict == labels[row.page_id] for row in unmatched) >= 196


def test_defaults_to_allow_without_training_examples(spark):
    assert classify_urls(make_pages(spark, []), jobs.URL_RULES).isEmpty()
    assert classify_urls(make_pages(spark, [(1, "http://a.b/")]), []).collect() == [
        (1, "a.b", "/", None, ALLOW, 0.0, 0.5)
    ]
