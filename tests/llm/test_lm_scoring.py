"""Test the lattice against brute-force segmentation, and document scores against a reference implementation."""

import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from learntrail.llm import jobs
from learntrail.llm.lattice import Lattice, UnigramVocabulary
from learntrail.llm.lm_scoring import LatticeLanguageModel
from learntrail.llm.piece_model import PieceModel
from learntrail.llm.tables import read_corpus_table
from learntrail.llm.word_encoder import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_text


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.of(
        PieceModel.load(resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE))
    )


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_stats(text, counts):
    tokens = tokenize(text)
    total = counts.total() + 0.5 * (len(counts) + 1)
    return (
        len(tokens),
        sum(counts[token] > 0 for token in tokens),
        sum(math.log10((counts[t] + 0.5) / total) for t in tokens),
    )


def test_lattice_sums_over_all_segmentations(vocabulary):
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.spellings)}

    def enumerate_segmentations(suffix):
        if not suffix:
            return [[]]
        prefix_sizes = [
            size for size in range(1, len(suffix) + 1) if suffix[:size] in piece_ids
        ]
        return [
            [piece_ids[suffix[:size]], *tail]
            for size in prefix_sizes
            for tail in enumerate_segmentations(suffix[size:])
        ]

    words = ["a", "nation", "été", "😀x", "aaaa"]
    counts = np.array([1, 2, 3, 4, 5])
    log_likelihoods = []
    expected_counts = np.zeros(len(piece_ids))
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(f" {word}".encode())
        path_probs = np.exp(
            [vocabulary.log_probabilities[path].sum() for path in paths]
        )
        log_likelihoods.append(np.log(path_probs.sum()))
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, count * prob / path_probs.sum())
    lattice = Lattice(vocabulary, pa.array(words))
    np.testing.assert_allclose(lattice.log_likelihoods(), log_likelihoods)
    np.testing.assert_allclose(
        lattice.expected_counts(counts), expected_counts, atol=1e-12
    )


def test_sample_corpus_matches_reference_unigram_stats(spark, small_dir):
    texts = dict(
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    actual = jobs.lm_scoring(spark, small_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            reference_unigram_stats(texts[row.doc_id], counts)
        )
        assert -math.inf < row.score < 0


def test_training_improves_held_out_likelihood(spark, small_dir, vocabulary):
    corpus_df = read_corpus_table(spark, small_dir, "documents")
    model = LatticeLanguageModel.fit(corpus_df.filter("doc_id >= 20"), vocabulary)
    assert np.exp(
        model.vocabulary.log_probabilities
    ).sum() + model.end_probability == pytest.approx(1)
    held_out_words = pa.array(
        " ".join(row.text for row in corpus_df.filter("doc_id < 20").collect())
        .lower()
        .split()
    )
    before, after = (
        Lattice(vocab, held_out_words).log_likelihoods().sum()
        for vocab in (vocabulary, model.vocabulary)
    )
    assert after > 0.8 * before


@pytest.mark.usefixtures("no_broadcasts")
def test_edge_case_scores_are_independent_of_shared_word_count(spark, vocabulary):
    train_rows = [
        *enumerate([*EDGE_CASE_TEXTS[:6], random_text(3000, 1)]),
        (None, "one one one"),
        (3, "one"),
    ]
    model = LatticeLanguageModel.fit(make_documents(spark, train_rows), vocabulary)
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    log_probs = dict(
        zip(model.vocabulary.spellings, model.vocabulary.log_probabilities)
    )

    @cache
    def log10_likelihood(word):
        forward = [0.0]
        for stop in range(1, len(word) + 1):
            starts = range(max(stop - 50, 0), stop)
            forward.append(
                np.logaddexp.reduce(
                    [
                        forward[start] + log_probs.get(word[start:stop], -np.inf)
                        for start in starts
                    ]
                )
            )
        return forward[-1] / math.log(10)

    texts = dict(enumerate([*EDGE_CASE_TEXTS, random_text(50_000, 2)])) | {
        None: "no id"
    }
    for shared_words in (0, 500):
        actual = model.score(
            make_documents(spark, [*texts.items(), (3, "one")]), shared_words
        ).collect()
        assert len(actual) == len(texts)
        for doc_id, *stats in actual:
            score = sum(
                log10_likelihood(b" " + word) for word in tokenize(texts[doc_id])[:-1]
            )
            expected = (
                *reference_unigram_stats(texts[doc_id], counts),
                score + math.log10(model.end_probability),
            )
            assert stats == pytest.approx(expected)


def test_empty_tables(spark, vocabulary):
    model = LatticeLanguageModel.fit(make_documents(spark, []), vocabulary)
    assert model.score(make_documents(spark, [])).isEmpty()
    assert model.score(make_documents(spark, [(1, "new")])).first()[:4] == (
        1,
        2,
        0,
        pytest.approx(0),
    )
