"""Collect Spark I/O metrics for a block of code from the session's event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class IOMetrics:
    """Spark I/O metrics. ``scans`` counts rows read from Parquet, keyed by the basename of the table path."""

    scans: Counter = field(default_factory=Counter)
    written: int = 0
    shuffled: int = 0
    task_memory: int = 0


@contextmanager
def rows_moved(spark: SparkSession, folder: Path) -> Iterator[IOMetrics]:
    """Create ``folder`` and log Spark events to it while the block runs. The metrics are populated only on exit."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_dir_uri, conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    io_metrics = IOMetrics()
    try:
        yield io_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()

    table_by_accumulator_id = {}
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        table_by_accumulator_id.update(_scan_counters(event.get("sparkPlanInfo", {})))
        task_metrics = event.get("Task Metrics", {})
        io_metrics.written += task_metrics.get("Output Metrics", {}).get(
            "Records Written", 0
        )
        io_metrics.shuffled += task_metrics.get("Shuffle Write Metrics", {}).get(
            "Shuffle Records Written", 0
        )
        io_metrics.task_memory = max(
            io_metrics.task_memory, task_metrics.get("Peak Execution Memory", 0)
        )
        for accumulator in event.get("Task Info", {}).get("Accumulables", []):
            if accumulator["ID"] in table_by_accumulator_id:
                io_metrics.scans[table_by_accumulator_id[accumulator["ID"]]] += int(
                    accumulator["Update"]
                )


def _scan_counters(node: dict) -> Iterator[tuple[int, str]]:
    if node.get("nodeName", "").startswith("Scan parquet"):
        (output_rows_metric,) = [
            metric
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        ]
        yield output_rows_metric["accumulatorId"], node["metadata"]["Location"].rstrip(
            "]"
        ).rpartition("/")[2]
    for child in node.get("children", []):
        yield from _scan_counters(child)
