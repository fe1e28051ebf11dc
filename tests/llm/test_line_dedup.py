"""Test line deduplication against reference SQL and hand-written cases."""

import numpy as np
import pytest

from learntrail.llm import jobs, jobs_sql, line_dedup
from learntrail.llm.line_dedup import (
    DuplicateBloomFilter,
    deduplicate_lines,
    might_contain,
)
from learntrail.llm.tasks import map_large_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    random_text,
)

MENU = "home | about | contact us"


def test_sample_corpus_matches_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.line_dedup(spark, medium_dir), jobs_sql.REMAINING_LINES, medium_dir
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(0).integers(0, 2**63, 10_000).astype(np.uint64)
    bloom = DuplicateBloomFilter(20_000)
    other_bloom = DuplicateBloomFilter(20_000)
    bloom.add(np.r_[hashes[:5000], hashes[:50]])
    bloom.add(hashes[50:100])
    other_bloom.add(np.r_[hashes[5000:], hashes[100:150]])
    bloom.merge(other_bloom.once, other_bloom.twice)
    assert (
        might_contain(bloom.once, hashes).all()
        and might_contain(bloom.twice, hashes[:150]).all()
    )
    assert might_contain(bloom.twice, hashes[150:]).mean() < 0.01


@pytest.mark.parametrize(
    ("keep", "max_filter_bytes"), [("first", 1), ("last", 1 << 20)]
)
@pytest.mark.usefixtures("tiny_blocks", "no_broadcasts")
def test_edge_case_rows_and_skewed_duplicate_line(spark, keep, max_filter_bytes):
    long_text = "\n".join(random_text(8, seed) for seed in range(20_000))
    rare_line = "only two documents hold this"
    short_line = "é" * 19
    accented_line = "ÉCOLE is not lower-cased here"
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, MENU),
        (20, f"{rare_line}\n{rare_line}\n{short_line}"),
        (21, f"{short_line}\n{accented_line}"),
    ]
    unchanged += [(22, f"{rare_line}\n{short_line}\n{accented_line}")] * 2 + [
        (23, accented_line.lower())
    ]
    with_duplicates = {
        30: f"{MENU}\nbody\n {MENU.upper()}\r",
        31: f"{long_text}\n{MENU}\n",
    }
    with_duplicates |= dict.fromkeys(range(32, 200), MENU)
    deduplicated = {30: ("body", 2), 31: (f"{long_text}\n", 1)} | dict.fromkeys(
        range(32, 200), ("", 1)
    )
    del deduplicated[30 if keep == "first" else 199]

    rows = unchanged + list(with_duplicates.items())
    result = deduplicate_lines(
        make_documents(spark, rows),
        keep=keep,
        carry=["lost"],
        max_filter_bytes=max_filter_bytes,
    )
    expected = []
    for doc_id, text in rows:
        expected_text, num_dropped = deduplicated.get(doc_id, (text or "", 0))
        expected.append(
            (doc_id, expected_text, (text or "").count("\n") + 1, num_dropped, "clash")
        )
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_empty_table_and_invalid_min_documents(spark):
    assert deduplicate_lines(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="min_documents"):
        deduplicate_lines(make_documents(spark, []), min_documents=1)


def test_task_output_bytes_per_line_are_bounded_regardless_of_task_count(
    spark, monkeypatch
):
    task_outputs = []

    def spy_map_large_rows(*args):
        task_outputs.append(map_large_rows(*args))
        return task_outputs[-1]

    monkeypatch.setattr(line_dedup, "map_large_rows", spy_map_large_rows)
    docs = spark.range(8000, numPartitions=16).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    line_dedup.build_duplicate_filter(docs, 20, line_dedup.MAX_FILTER_BYTES)
    assert (
        0
        < sum(len(value) for row in task_outputs[0].collect() for value in row[1:])
        <= 8 * 8000
    )
