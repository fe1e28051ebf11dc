"""Versioned result storage with atomic overwrites and upserts.

A result is a folder of numbered versions. Each version is written under a unique name and becomes visible only once it
has an entry in ``_commits``, so a job that fails midway leaves the previous version readable. The ``_latest`` file
points to the current version's folder: a plain Parquet reader can follow it, and lookups start from it to avoid listing
the versions. This module never overwrites or deletes data; retention of old versions is up to the folder's owner.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import takewhile
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learntrail.operators.joins import attach
from learntrail.session import default_settings
from learntrail.sources import files

logger = logging.getLogger(__name__)

DELETED_COLUMN = "_deleted"
FRESH_COLUMN = "_fresh"
LATEST_POINTER_FILE = "_latest"
PAGE_ROWS = 1024
_COMPACTION_RATIO = 0.25
_VERSION_NAME_PATTERN = re.compile(rb"v([0-9]{10})-[0-9a-f]{12}")
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": str(PAGE_ROWS)}
# With few partitions, one open writer per partition lets a task write its rows without buffering and sorting them.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass(frozen=True)
class Version:
    number: int
    path: str
    manifest: dict


def iter_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the committed versions in a folder, newest first."""
    for number in range(_find_latest_version_number(spark, folder), -1, -1):
        commit = json.loads(files.read_bytes(spark, _commit_path(folder, number)))
        yield Version(number, f"{folder}/{commit['name']}", commit["manifest"])


def _commit_path(folder: str, number: int) -> str:
    return f"{folder}/_commits/{number:010d}.json"


def _find_latest_version_number(spark: SparkSession, folder: str) -> int:
    """Return the latest committed version number, or -1 if there is none.

    The pointer file is written after the commit, so a crash can leave it stale, truncated or missing.
    """
    try:
        pointer_match = _VERSION_NAME_PATTERN.fullmatch(
            files.read_bytes(spark, f"{folder}/{LATEST_POINTER_FILE}")
        )
    except Py4JJavaError:
        pointer_match = None
    number = int(pointer_match[1]) if pointer_match else -1
    while files.exists(spark, _commit_path(folder, number + 1)):
        number += 1
    return number


def find_latest_version(spark: SparkSession, folder: str) -> Version | None:
    return next(iter_versions(spark, folder), None)


def require_latest_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
    version = find_latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"{folder} holds no complete version")
    return version


@contextmanager
def new_version(spark: SparkSession, folder: str, **manifest) -> Iterator[Version]:
    """Yield a new version to write files into, and commit it if the block exits without an error."""
    number = _find_latest_version_number(spark, folder) + 1
    name = f"v{number:010d}-{uuid.uuid4().hex[:12]}"
    yield Version(number, f"{folder}/{name}", manifest)
    commit = json.dumps({"name": name, "manifest": manifest}, indent=1)
    files.create(spark, _commit_path(folder, number), commit.encode())
    files.overwrite_file(spark, f"{folder}/{LATEST_POINTER_FILE}", name.encode())


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    """Read a version written by :func:`publish`."""
    schema = StructType.fromJson(version.manifest["schema"])
    return spark.read.schema(schema).parquet(version.path).select(*schema.names)


def publish(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    **manifest,
) -> DataFrame:
    """Write ``df`` as the folder's latest version, and return the stored rows."""
    with new_version(
        df.sparkSession, folder, schema=df.schema.jsonValue(), **manifest
    ) as version:
        with default_settings(
            df.sparkSession, _CONCURRENT_WRITER_SETTINGS if partition_by else {}
        ):
            df.write.options(**(options or {})).partitionBy(*partition_by).parquet(
                version.path
            )
    return read_version(df.sparkSession, version)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version published to a folder."""
    return read_version(spark, require_latest_version(spark, folder))


def read_appended(spark: SparkSession, folder: str, partition: str) -> DataFrame:
    """Read one partition, such as ``status=good``, across all versions of an append-only result."""
    schema = StructType.fromJson(
        require_latest_version(spark, folder).manifest["schema"]
    )
    paths = [f"{version.path}/{partition}" for version in iter_versions(spark, folder)]
    return spark.read.schema(schema).parquet(
        *[path for path in paths if files.exists(spark, path)]
    )


def write_report(spark: SparkSession, folder: str, metrics: dict) -> None:
    """Log a job's metrics and save them as JSON."""
    with new_version(spark, folder, report=metrics):
        logger.info("%s: %s", folder, json.dumps(metrics))


def read_report(spark: SparkSession, folder: str) -> dict:
    return require_latest_version(spark, folder).manifest["report"]


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent digest of all rows, used to check that saved progress belongs to the same input."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


class KeyedTable:
    """A merge-on-read table with a unique key, where an upsert writes only the changed rows.

    Reads apply the updates on top of the latest full snapshot. To bound that cost, every ``compact_after`` updates are
    compacted into one, or into a new full snapshot once they are large relative to the table. ``initial`` holds the
    table's rows before the first write.

    Set ``clustered`` for tables that are looked up by key. Their files then hold sorted key ranges in small Parquet
    pages, so a filter on the key can skip the pages it does not need.
    """

    def __init__(
        self,
        initial: DataFrame,
        folder: str,
        key: Sequence[str],
        compact_after: int = 16,
        clustered: bool = False,
    ):
        self.spark = initial.sparkSession
        self.initial = initial
        self.folder = folder
        self.key = list(key)
        self.compact_after = compact_after
        self.clustered = clustered

    def is_unwritten(self) -> bool:
        return find_latest_version(self.spark, self.folder) is None

    def rests_on_initial(self) -> bool:
        """Return whether reads still depend on ``initial`` because no full snapshot has been written."""
        return self._layers()[0] is self.initial

    def notes(self) -> dict:
        """Return the metadata committed with the latest write, such as the writer's input offset."""
        version = find_latest_version(self.spark, self.folder)
        return version.manifest["notes"] if version else {}

    def replace(self, df: DataFrame, **notes) -> DataFrame:
        """Write a full snapshot. Returns the stored rows, including any columns outside the table's schema."""
        return self._write(df, "full", notes)

    def upsert(self, changes: DataFrame, **notes) -> DataFrame:
        """Upsert rows by key, and delete those whose ``DELETED_COLUMN`` is true. Returns the stored changes.

        A writer may set ``FRESH_COLUMN`` on a row whose key has never appeared before, so reads avoid shuffling it.
        """
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        stored_changes = self._write(changes, "update", notes)
        base, updates = self._layers()
        if len(updates) >= self.compact_after:
            if self._stack(updates).count() >= _COMPACTION_RATIO * base.count():
                self.replace(self.read(), **notes)
            else:
                self._write(self._newest(self._stack(updates)), "merged", notes)
        return stored_changes

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` filters on key columns and is applied before any shuffle."""
        base, updates = self._layers()
        columns = self.initial.columns
        base = (key_filter(base) if key_filter else base).select(*columns)
        if not updates:
            return base
        changes = (
            key_filter(self._stack(updates)) if key_filter else self._stack(updates)
        )
        if FRESH_COLUMN in changes.columns:
            is_new_key = reduce(
                and_, map(F.isnotnull, self.key), F.col(FRESH_COLUMN).eqNullSafe(True)
            )
            base = base.unionByName(changes.filter(is_new_key).select(*columns))
            changes = changes.filter(~is_new_key)
        if FRESH_COLUMN in changes.columns and not key_filter:
            unchanged_df = attach(
                base, changes.select(*self.key), self.key, "left_anti", self.key[-1]
            )
        else:
            unchanged_df = base.join(changes.select(*self.key), self.key, "left_anti")
        latest_changes = self._newest(changes) if len(updates) > 1 else changes
        return (
            latest_changes.filter(~F.col(DELETED_COLUMN))
            .select(*columns)
            .unionByName(unchanged_df)
        )

    def updates_after(self, version_number: int) -> tuple[DataFrame | None, int]:
        """Return all rows upserted after ``version_number``, and the version number to pass to the next call."""
        newer = takewhile(
            lambda version: version.number > version_number,
            iter_versions(self.spark, self.folder),
        )
        updates = [version for version in newer if version.manifest["kind"] == "update"]
        return (
            (self._stack(updates), updates[0].number)
            if updates
            else (None, version_number)
        )

    def _write(self, df: DataFrame, kind: str, notes: dict) -> DataFrame:
        if not self.clustered:
            return publish(df, self.folder, kind=kind, notes=notes)
        partitioned_df = df if kind == "update" else df.repartitionByRange(*self.key)
        sorted_df = partitioned_df.sortWithinPartitions(*self.key)
        return publish(
            sorted_df, self.folder, options=_SMALL_PAGE_OPTIONS, kind=kind, notes=notes
        )

    def _layers(self) -> tuple[DataFrame, list[Version]]:
        """Return the latest full snapshot (or ``initial``) and the updates to apply on top of it."""
        updates = []
        for version in iter_versions(self.spark, self.folder):
            if version.manifest["kind"] == "full":
                return read_version(self.spark, version), updates
            if not updates or updates[-1].manifest["kind"] != "merged":
                updates.append(version)
        return self.initial, updates

    def _stack(self, updates: Sequence[Version]) -> DataFrame:
        dfs = [
            read_version(self.spark, update).withColumn(
                "_version", F.lit(update.number)
            )
            for update in updates
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def _newest(self, changes: DataFrame) -> DataFrame:
        value_columns = [
            name
            for name in (*self.initial.columns, DELETED_COLUMN)
            if name not in self.key
        ]
        return changes.groupBy(*self.key).agg(
            *[F.max_by(name, "_version").alias(name) for name in value_columns]
        )
