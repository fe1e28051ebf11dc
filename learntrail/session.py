"""Spark session setup, and the shared scratch storage that jobs use to truncate lineage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
import warnings
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from learntrail.sources import files

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site costs several JVM round trips per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# A materialized table's shuffle files are never read again, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_tables: ContextVar[list[tuple] | None] = ContextVar(
    "scoped_tables", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("learntrail").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given SQL settings, skipping any that are already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None:
        return cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)), cores)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that goes away with the process.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="learntrail-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        folder = f"file:{temp_dir}"
    if folder.startswith("file:") and not _is_local(spark):
        warnings.warn(
            f"{folder} is a local path, so it has to be the same shared mount on every machine",
            stacklevel=1,
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/learntrail-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new scratch folder."""
    return (
        str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark, "output")
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created inside the block."""
    scratch_tables = []
    token = _scoped_tables.set(scratch_tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for file_system, hadoop_path in scratch_tables:
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new scratch Parquet table and read it back.

    The table lasts until the enclosing :func:`scratch_scope` exits or, without one, until the session ends. Best for
    large results, since later reads benefit from column and partition pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "table")
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.partitionBy(*partition_by).parquet(path)
    file_system, hadoop_path = files.locate(spark, path)
    if (scope := _scoped_tables.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.append((file_system, hadoop_path))
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, preserving its partitions and the row order within them."""
    get_shared_folder(df.sparkSession)
    # toDF assigns new expression IDs, so the result can be joined back to its source without ambiguous columns.
    return df.toDF(*df.columns).checkpoint()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
