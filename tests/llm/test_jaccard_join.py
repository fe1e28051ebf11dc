"""Test the Jaccard similarity join against reference SQL and a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from learntrail.llm import jobs, jobs_sql, partenum
from learntrail.llm.components import connected_components
from learntrail.llm.jaccard_join import jaccard_components
from learntrail.llm.partenum import PartEnum, ShingleSets, frequency_levels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    random_text,
)


def shingles(text, size=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, threshold):
    pairs = combinations(enumerate(shingle_sets), 2)
    return {
        (i, j)
        for (i, left), (j, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    }


def roots(num_nodes, edges):
    root = list(range(num_nodes))
    while unmerged_edges := [edge for edge in edges if root[edge[0]] != root[edge[1]]]:
        for src, dst in unmerged_edges:
            root[src] = root[dst] = min(root[src], root[dst])
    return root


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def candidate_pairs(texts, threshold):
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    scheme = PartEnum(threshold, 1 << 50)
    buckets = defaultdict(set)
    for band in scheme.sign(shingle_sets):
        counts = Counter(band.ids.ravel().tolist())
        levels = frequency_levels(np.vectorize(counts.get)(band.ids))
        for member, signature in zip(*scheme.rarest(band, levels, shingle_sets.sizes)):
            buckets[signature].add(member)
    return {
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    }


def test_sample_corpus_matches_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.jaccard_join(spark, medium_dir), jobs_sql.SHINGLE_COMPONENTS, medium_dir
    )


@pytest.mark.parametrize("min_parts", [1, partenum.MIN_PARTS])
@pytest.mark.parametrize(
    "threshold", [Fraction(11, 20), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_share_a_signature(monkeypatch, threshold, min_parts):
    monkeypatch.setattr(partenum, "MIN_PARTS", min_parts)
    texts = []
    for size in [
        *range(1, 70),
        95,
        96,
        127,
        128,
        191,
        192,
        255,
        256,
        383,
        384,
        511,
        512,
    ]:
        shared = [f"{size}:{word}" for word in range(size)]
        extra = [f"{size}+{word}" for word in range(int(size / threshold) - size)]
        split_index = (0, len(extra) // 2)[size % 2]
        texts += [
            " ".join(shared + extra[:split_index]),
            " ".join(shared + extra[split_index:]),
        ]
    assert candidate_pairs(texts, threshold) >= {
        (i, i + 1) for i in range(0, len(texts), 2)
    }


def test_shared_boilerplate_produces_no_candidate_pairs():
    texts = [
        f"{random_text(60, 0)} " + " ".join(f"{doc_id}:{word}" for word in range(150))
        for doc_id in range(200)
    ]
    assert not candidate_pairs(texts, Fraction(3, 4))


@pytest.mark.parametrize("count_links", [False, True])
def test_edge_cases_and_large_clusters_match_brute_force(spark, request, count_links):
    if not count_links:
        request.getfixturevalue("no_broadcasts")
        request.getfixturevalue("tiny_blocks")
    rng = random.Random(0)
    chain_words = random_text(400, 1).split()
    long_text = random_text(30_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\twords",
        long_text,
        apply_random_edits(long_text, 500, rng),
    ]
    texts += [
        apply_random_edits(random_text(120, 3), rng.randrange(6), rng)
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{random_text(60, 4)} {random_text(suffix_len, 100 + suffix_len)}"
        for suffix_len in range(40)
    ]
    texts += [random_text(num_words, 5) for num_words in (7, 8, 10)]
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    edges = brute_force_similar_pairs(shingle_sets, Fraction(3, 4))
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (i, len(shingle_sets[i]), root, degrees[i])
        for i, root in enumerate(roots(len(shingle_sets), edges))
    ]

    rows = [*enumerate(texts), *enumerate(texts[:30]), (None, texts[0])]
    result = jaccard_components(
        make_documents(spark, rows), count_links=count_links, tile_shingles=9000
    )
    assert sorted(result.collect()) == [
        row if count_links else row[:-1] for row in expected
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(600), 600)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *[(nodes[200], leaf) for leaf in nodes[200:400]],
    ]
    edges += [tuple(rng.choices(nodes[400:], k=2)) for _ in range(120)]
    rng.shuffle(edges)
    result = connected_components(
        spark.createDataFrame(edges, "one long, other long").coalesce(3)
    )
    assert sorted(result.collect()) == [
        pair for pair in enumerate(roots(600, edges)) if pair[0] != pair[1]
    ]


def test_empty_table_and_invalid_threshold(spark):
    assert jaccard_components(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(make_documents(spark, []), threshold=0.5)
