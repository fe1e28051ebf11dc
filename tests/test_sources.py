"""Tests for input readers, versioned table storage and checkpointing."""

import os
from types import SimpleNamespace

import pandas as pd
import pytest

from learntrail.session import checkpoint, materialize, get_shared_folder
from learntrail.sources import files
from learntrail.sources.store import (
    DELETED_COLUMN,
    KeyedTable,
    publish,
    read_published,
    read_report,
    iter_versions,
    write_report,
)
from learntrail.sources.tables import (
    read_table,
    scan_interactions,
    scan_lectures,
    scan_questions,
)


@pytest.mark.parametrize(
    ("name", "scan"),
    [
        ("interactions", scan_interactions),
        ("questions", scan_questions),
        ("lectures", scan_lectures),
    ],
)
def test_csv_columns_are_resolved_by_name(spark, small_dir, tmp_path, name, scan):
    table = pd.read_parquet(f"{small_dir}/{name}.parquet")
    table[table.columns[::-1]].assign(extra="ignored").to_csv(
        tmp_path / "export.csv", index=False
    )
    csv_df = scan(spark, f"{tmp_path}/export.csv")
    parquet_df = read_table(spark, small_dir, name).replace("", None)
    assert csv_df.dtypes == parquet_df.dtypes
    assert sorted(csv_df.collect()) == sorted(parquet_df.collect())


def test_reads_interactions_from_train_csv(spark, small_dir, tmp_path):
    pd.read_parquet(f"{small_dir}/interactions.parquet").head(9).to_csv(
        tmp_path / "train.csv", index=False
    )
    assert read_table(spark, str(tmp_path), "interactions").count() == 9


def test_missing_tables_and_columns_raise_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="questions"):
        read_table(spark, str(tmp_path), "questions")
    pd.DataFrame({"question_id": [1], "part": [2]}).to_parquet(
        tmp_path / "questions.parquet"
    )
    with pytest.raises(ValueError, match="bundle_id, correct_answer, tags"):
        read_table(spark, str(tmp_path), "questions")
    assert scan_questions(
        spark, f"{tmp_path}/questions.parquet", ("question_id", "part")
    ).collect() == [(1, 2)]


def test_publish_replaces_table_only_on_success(spark, tmp_path):
    table_dir = str(tmp_path)
    (tmp_path / "unrelated.txt").write_text("stays")
    publish(spark.range(3), table_dir)
    publish(spark.range(5), table_dir)
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id"),
            table_dir,
        )
    assert read_published(spark, table_dir).count() == 5
    assert (tmp_path / "unrelated.txt").read_text() == "stays"


def test_parquet_reader_can_read_latest_version_via_pointer_file(spark, tmp_path):
    for num_rows in (3, 5):
        publish(spark.range(num_rows), str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path / (tmp_path / "_latest").read_text())).count()
        == 5
    )


@pytest.mark.parametrize("pointer", [b"", b"v0000000001-0123456789ab"])
def test_version_lookup_reads_one_commit_and_tolerates_stale_pointer(
    spark, tmp_path, monkeypatch, pointer
):
    for number in range(30):
        write_report(spark, str(tmp_path), {"number": number})
    accessed_paths, original_locate = [], files.locate
    monkeypatch.setattr(
        files,
        "locate",
        lambda spark, path: accessed_paths.append(path) or original_locate(spark, path),
    )
    assert read_report(spark, str(tmp_path)) == {"number": 29}
    assert len(accessed_paths) == 3
    files.overwrite_file(spark, f"{tmp_path}/_latest", pointer)
    assert read_report(spark, str(tmp_path)) == {"number": 29}


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = spark.createDataFrame([], "kind string, id long")
    assert publish(empty_df, str(tmp_path), ["kind"]).dtypes == empty_df.dtypes


@pytest.mark.parametrize(("size", "compacted_to"), [(4, "full"), (200, "merged")])
def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, tmp_path, size, compacted_to
):
    expected = {key: 10 * key for key in range(size)}
    table = KeyedTable(
        spark.createDataFrame(list(expected.items()), "id long, value long"),
        str(tmp_path),
        ["id"],
        3,
    )
    for changes in [
        {1: 11, -4: 40},
        {1: None, 2: None},
        {1: 12},
        {3: None, -9: None},
        {-4: None},
        {0: 5},
    ]:
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.upsert(
            spark.createDataFrame(
                rows, f"id long, value long, {DELETED_COLUMN} boolean"
            ),
            mark=len(rows),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert table.notes() == {"mark": len(rows)}
    assert {
        version.manifest["kind"] for version in iter_versions(spark, str(tmp_path))
    } == {"update", compacted_to}
    assert table.updates_after(-1)[0].count() == 9


def test_materialize_and_checkpoint_write_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    initial_file_count = sum(
        len(filenames) for *_, filenames in os.walk(checkpoint_dir)
    )
    checkpoint(spark.range(3))
    assert (
        sum(len(filenames) for *_, filenames in os.walk(checkpoint_dir))
        > initial_file_count
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
