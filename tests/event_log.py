"""Capture executed plans and metrics from the Spark event log, including stages before checkpoints and writes."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class Executed:
    """Final physical plans and aggregated metrics for all captured executions."""

    def __init__(self) -> None:
        self._plans: dict[int, dict] = {}
        self._totals = Counter()
        self.rows_read = self.rows_written = 0

    def take(self, event: dict) -> None:
        if "sparkPlanInfo" in event:
            self._plans[event["executionId"]] = event["sparkPlanInfo"]
        elif (
            event["Event"] == "SparkListenerTaskEnd"
            and event["Task End Reason"]["Reason"] == "Success"
        ):
            self.rows_read += event["Task Metrics"]["Input Metrics"]["Records Read"]
            self.rows_written += event["Task Metrics"]["Output Metrics"][
                "Records Written"
            ]
            updates = [
                update
                for update in event["Task Info"]["Accumulables"]
                if update.get("Metadata") == "sql"
            ]
            self._totals.update(
                {update["ID"]: int(update["Update"]) for update in updates}
            )

    def nodes(self, pattern: str) -> list[dict]:
        """Return the plan nodes whose description matches the regex pattern."""
        return [
            node
            for plan in self._plans.values()
            for node in _walk(plan)
            if re.search(pattern, _describe(node))
        ]

    def _total(self, nodes: list[dict], name: str) -> int:
        ids = {
            metric["accumulatorId"]
            for node in nodes
            for metric in node["metrics"]
            if metric["name"] == name
        }
        return sum(self._totals[accumulator_id] for accumulator_id in ids)

    def scanned(self, table: str) -> int:
        """Return the total output row count across all scans of the table."""
        return self._total(self.nodes(f"^FileScan.*{table}"), "number of output rows")

    def shuffled(self, column: str) -> int:
        """Return the total number of records written by shuffles partitioned on the column."""
        return self._total(
            self.nodes(f"^Exchange.*{column}"), "shuffle records written"
        )

    def raw_shuffles(self, table: str) -> list[int]:
        """Return the record count of each shuffle that receives unaggregated rows from the table."""

        def is_raw(node: dict) -> bool:
            forwards_raw_rows = "Aggregate" not in node["nodeName"] and any(
                map(is_raw, node["children"])
            )
            return forwards_raw_rows or bool(
                re.search(f"^FileScan.*{table}", _describe(node))
            )

        return [
            self._total([node], "shuffle records written")
            for node in self.nodes("^Exchange")
            if is_raw(node)
        ]


def _describe(node: dict) -> str:
    return f"{node['simpleString']} {node['metadata'].get('Location', '')}"


def _walk(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _walk(child)


@contextmanager
def executions(folder: Path) -> Iterator[Executed]:
    """Log Spark events to a new directory while the block runs. The yielded summary is populated on exit."""
    spark = SparkSession.active()
    jvm, context = spark._jvm, spark._jsc.sc()
    folder.mkdir(parents=True)
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        context.hadoopConfiguration(),
    )
    summary = Executed()
    context.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    context.addSparkListener(listener)
    try:
        yield summary
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as log_file:
        for line in log_file:
            summary.take(json.loads(line))
