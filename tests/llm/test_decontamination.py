"""Test winnowing-based decontamination against reference SQL and a brute-force search."""

import random
import re

import pytest

from learntrail.llm import jobs, jobs_sql
from learntrail.llm.decontamination import find_contamination, extract_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    random_text,
)


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(doc_words) if item_words else 0):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    spans = zip(
        sorted(hit_positions - {pos + 1 for pos in hit_positions}),
        sorted({pos + 1 for pos in hit_positions} - hit_positions),
    )
    return len(doc_words), list(spans), len(hit_positions), sorted(matched_ids - {None})


def make_benchmark(spark, items):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_sample_corpus_matches_sql(spark, medium_dir):
    result = jobs.decontamination(spark, medium_dir)
    assert not result.filter("contaminated").isEmpty()
    assert_matches_sql(result, jobs_sql.BENCHMARK_OVERLAP, medium_dir)


@pytest.mark.usefixtures("no_broadcasts")
def test_finds_all_ngram_matches_and_ignores_shorter_overlaps(spark):
    rng = random.Random(0)
    item_words = random_text(40, 1).split()
    items = [
        (1, " ".join(item_words)),
        (2, "Two, words!"),
        (2, "Two, words!"),
        (3, None),
        (4, "?!"),
        (None, "one"),
    ]
    items += [
        (10, " ".join(item_words[20:33])),
        (5, "la " * 12),
        (6, " ".join(rng.choices("ab", k=16))),
    ]
    items += [(7, "ÉCOLE école")]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 9,
        "la " * 30,
        f"{random_text(20_000, 2)} {'-'.join(item_words[-10:]).upper()}",
    ]
    texts += [
        f"{random_text(offset, 3)} {' '.join(item_words[offset : offset + size])} z"
        for offset in range(31)
        for size in (9, 10)
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(10)]
    rows = [*enumerate(texts), (None, "one two words"), (3, "one"), (3, "another one")]

    result = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    ).collect()
    result = [
        (row.doc_id, row.n_words, list(map(tuple, row.spans)), row.n_hit, row.item_ids)
        for row in result
    ]
    expected = [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in set(rows)
    ]
    assert sorted(result, key=str) == sorted(expected, key=str)


def test_words_split_only_on_non_alphanumeric_ascii(spark):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    texts = [all_chars, "x".join(all_chars[:256])]
    result = (
        make_documents(spark, list(enumerate(texts)))
        .select("doc_id", extract_words("text"))
        .collect()
    )
    assert dict(result) == dict(enumerate(map(words, texts)))


def test_empty_tables(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, "a b")])
    ).isEmpty()
    assert find_contamination(
        make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    ).collect() == [(1, 2, [], 0, [])]
