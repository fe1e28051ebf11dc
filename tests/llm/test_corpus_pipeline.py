"""Test the corpus pipeline on a synthetic corpus with a targeted case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import random_text

SCHEMA = pa.schema(
    zip(
        corpus_pipeline.COLUMNS,
        [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()],
    )
)
FOOTER = "a footer that several documents share"


def write_corpus(folder, rows):
    records = [
        {"doc_id": doc_id, "text": text, "lang": "xx", "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    table = pa.Table.from_pylist(records, SCHEMA)
    pq.write_table(
        table.append_column("goes", table["text"]), folder / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [random_text(20, 99)]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path, monkeypatch):
    clean_docs = {
        1: random_text(50, 1),
        2: random_text(30_000, 2),
        3: random_text(200, 3),
    }
    dirty_docs = {
        10: None,
        11: "12345 !!!",
        20: f"{random_text(40, 4)}\n{FOOTER}",
        21: FOOTER,
        22: f"{FOOTER}\n{random_text(40, 5)}",
        30: clean_docs[1],
        31: f"{clean_docs[3]} and one more phrase",
        40: f"{random_text(40, 6)} {random_text(12, 99)}",
    }
    data_dir = write_corpus(
        tmp_path,
        [
            *clean_docs.items(),
            *dirty_docs.items(),
            (2, clean_docs[2]),
            (None, random_text(9, 7)),
        ],
    )
    stage_inputs = []

    def spy_on(stage):
        def run(spark, docs, sf_dir):
            assert docs.columns == corpus_pipeline.COLUMNS
            stage_inputs.append({row.doc_id: row for row in docs.collect()})
            return stage(spark, docs.withColumn("goes", docs.text), sf_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result = corpus_pipeline.run(spark, data_dir).collect()

    removed_ids = [
        before.keys() - after.keys()
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    assert removed_ids == [{None, 10, 11}, {21}, {30, 31}, {40}]
    expected_texts = clean_docs | {20: random_text(40, 4), 22: dirty_docs[22]}
    assert {
        row.doc_id: (row.text, row.n_chars) for row in stage_inputs[-1].values()
    } == {doc_id: (text, len(text)) for doc_id, text in expected_texts.items()}
    assert sorted(row.doc_id for row in result) == sorted(expected_texts)
    assert all(row.round_trip and row.parity for row in result)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
