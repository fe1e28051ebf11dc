"""Test the language identification model: held-out accuracy, gradients and edge cases."""

import zlib
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from learntrail.llm import jobs
from learntrail.llm.language_id import (
    ByteConvNet,
    split_byte_windows,
    fit_language_identifier,
    identify_languages,
)
from learntrail.llm.tables import read_corpus_table
from tests.llm.support import make_documents


def test_accuracy_on_held_out_documents(spark, medium_dir):
    languages = dict(
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    result = jobs.language_id(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 < row.score <= 1
        for row in result
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in result if row.held_out]
        )
        > 0.98
    )


def test_gradients_match_finite_differences():
    windows, labels = split_byte_windows(
        pa.array(["The quick brown fox", "jumps ÜBER"])
    )
    languages, *weights = astuple(
        ByteConvNet.trained(["a", "b"], windows, labels, steps=1)
    )
    weights = [param.astype(float) for param in weights]
    model = ByteConvNet(languages, *weights)
    rng = np.random.default_rng(0)

    def compute_loss():
        return -np.log(model.predict(windows)[[0, 1], labels]).mean()

    for param, gradient in zip(weights, model.gradients(windows, labels)):
        base_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=param.shape) * (param != 0)
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        param -= delta


def test_edge_case_rows(spark):
    # Two synthetic languages.
    labelled = [("la li lo " * size, "ll") for size in range(1, 30)] + [
        ("жу жа " * size, "zh") for size in range(1, 9)
    ]
    labelled += [(None, "no"), ("123", "no"), ("unlabelled", None)]
    labelled = spark.createDataFrame(labelled, "text string, lang string").coalesce(2)
    model = fit_language_identifier(labelled, max_documents=20, steps=60)
    reordered_model = fit_language_identifier(
        labelled.union(labelled).orderBy(F.desc("text")), max_documents=20, steps=60
    )
    assert model.languages == ["ll", "zh"]
    np.testing.assert_array_equal(model.output, reordered_model.output)

    expected = {None: "und", "": "und", " 12 € 😀\n": "und", "LA LO": "ll", "ж": "zh"}
    expected["la li " * 20_000 + "жу жа " * 60_000] = "zh"
    rows = [*enumerate(expected), (None, "ж"), (None, "ж")]
    result = identify_languages(make_documents(spark, rows), model).collect()
    assert [row[:2] for row in result] == [
        (doc_id, expected[text]) for doc_id, text in rows
    ]
    assert all((row.score == 0) == (row.lang_pred == "und") for row in result)


def test_single_language_and_empty_training_set(spark):
    docs = make_documents(spark, [(1, "text")]).withColumn("lang", F.lit("xx"))
    assert identify_languages(docs, fit_language_identifier(docs)).collect() == [
        (1, "xx", 1.0)
    ]
    untrained_model = fit_language_identifier(docs.limit(0))
    assert identify_languages(docs, untrained_model).collect() == [(1, "und", 0.0)]
    assert identify_languages(docs.limit(0), untrained_model).isEmpty()
