"""Write a stream to a stored table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from learntrail.session import (
    SHUFFLE_PARTITIONS_SETTING,
    default_settings,
    scratch_scope,
    get_target_parallelism,
)
from learntrail.sources.store import KeyedTable

UpdateFunction = Callable[[DataFrame, KeyedTable], DataFrame]

# Without a watermark, state grows unbounded, so it must be stored on disk rather than on the heap.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable:
    """A table stored under ``folder`` and incrementally updated from ``stream``.

    ``update`` takes a micro-batch and the current table and returns the rows to upsert; in ``complete`` mode they
    overwrite the table. The batch ID is committed together with those rows, so a batch replayed after a restart is
    skipped. ``view`` maps the stored rows, which may include internal state, to the output exposed to readers. Set
    ``clustered`` when ``update`` looks up stored rows by key.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        key: Sequence[str],
        *,
        mode: str = "append",
        schema: StructType | str | None = None,
        update: UpdateFunction = lambda batch, table: batch,
        view: Callable[[DataFrame], DataFrame] = lambda df: df,
        clustered: bool = False,
    ):
        empty_df = stream.sparkSession.createDataFrame(
            [], schema or stream.schema
        ).limit(0)
        self.table = KeyedTable(empty_df, f"{folder}/table", key, clustered=clustered)
        self.stream = stream
        self.folder = folder
        self.mode = mode
        self.update = update
        self.view = view

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.outputMode(self.mode).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        spark = self.stream.sparkSession
        with default_settings(
            spark,
            STATE_STORE_DEFAULTS
            | {SHUFFLE_PARTITIONS_SETTING: str(get_target_parallelism(spark))},
        ):
            return (
                (writer.trigger(**trigger) if trigger else writer)
                .foreachBatch(self.commit)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        return self.view(self.table.read())

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        last_batch_id = self.table.notes().get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.folder} is at batch {last_batch_id}, but its stream restarted from {batch_id}"
            )
        if batch_id == last_batch_id:
            # Stateful operators save their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        write = (
            self.table.replace
            if self.mode == "complete" or last_batch_id < 0
            else self.table.upsert
        )
        with scratch_scope():
            write(self.update(batch, self.table), batch_id=batch_id)
