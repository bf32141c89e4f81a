"""Helpers for inspecting Spark physical plans and task metrics."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Make Spark plan small tables like large ones: disable automatic broadcast joins and lower the skew join thresholds.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, one operator per line."""
    return "\n".join(node.simpleString(100) for node in _execute_and_get_plan_nodes(df))


def rows_scanned(df: DataFrame) -> int:
    """Execute the query and return the total number of rows output by its Parquet and ORC scans."""
    scans = [
        node
        for node in _execute_and_get_plan_nodes(df)
        if node.nodeName().startswith(("Scan parquet", "Scan orc"))
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run the action and return the metrics of all its tasks, using an event log in `log_dir`, which must not exist."""
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(
        json.loads, (log_dir / "events").read_text(encoding="utf-8").splitlines()
    )
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def rows_read(task_metrics: list[dict]) -> int:
    return sum(task["Input Metrics"]["Records Read"] for task in task_metrics)


def rows_shuffled(task_metrics: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def bytes_shuffled(task_metrics: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in task_metrics
    )


def _execute_and_get_plan_nodes(df: DataFrame) -> list:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return list(_walk_plan(execution.executedPlan()))


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
