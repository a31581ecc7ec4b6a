"""Collect read, write and shuffle row counts for a block of jobs from Spark's event log."""

import json
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    most_rows_written_by_a_task: int = 0
    most_rows_shuffled_to_a_task: int = 0


@contextmanager
def measured_work(spark):
    """Yield an ``ExecutionMetrics`` instance that is populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ExecutionMetrics()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_text().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                rows_written = task_metrics["Output Metrics"]["Records Written"]
                shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics.most_rows_written_by_a_task = max(
                    metrics.most_rows_written_by_a_task, rows_written
                )
                metrics.most_rows_shuffled_to_a_task = max(
                    metrics.most_rows_shuffled_to_a_task, shuffle_rows_read
                )
