"""Read task metrics from Spark's event log: execution memory for sorts and aggregations, and input row counts."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def measure_peak_write_memory(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> int:
    """Run ``job``, logging to a new ``log_dir``, and return the peak execution memory of any write task, in bytes."""
    task_metrics = _collect_task_metrics(spark, log_dir, job)
    return max(
        task["Peak Execution Memory"]
        for task in task_metrics
        if task["Output Metrics"]["Records Written"]
    )


def count_rows_read(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> int:
    """Run ``job``, logging to a new ``log_dir``, and return the total number of rows read by its table scans."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in _collect_task_metrics(spark, log_dir, job)
    )


def _collect_task_metrics(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> list[dict]:
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "tasks").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
