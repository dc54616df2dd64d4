"""Capture the physical plans and metrics of an action's queries from the Spark SQL status store."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class Execution(NamedTuple):
    plan: str
    scanned_rows: int
    shuffled_rows: int

    def reads(self, path: str) -> bool:
        return any(
            path in location
            for location in re.findall(
                r"Scan parquet.*\n.*\n.*\nLocation: .*", self.plan
            )
        )

    def shuffles(self, column: str) -> bool:
        return any(
            f"{column}#" in columns
            for columns in re.findall(r"\) Exchange\nInput .*", self.plan)
        )


def capture_executions(
    spark: SparkSession, action: Callable[[], object]
) -> list[Execution]:
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    def get_execution(exec_id: int) -> Execution:
        values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)$",
                store.executionMetrics(exec_id).mkString("\n"),
                re.MULTILINE,
            )
        )
        nodes = [
            (node.name(), node) for node in as_java(store.planGraph(exec_id).allNodes())
        ]

        def sum_metric(node_prefix: str, metric_name: str) -> int:
            metrics = (
                m
                for name, node in nodes
                if name.startswith(node_prefix)
                for m in as_java(node.metrics())
            )
            matching_metrics = (m for m in metrics if metric_name in m.name())
            return sum(
                int(values.get(str(m.accumulatorId()), "0").replace(",", ""))
                for m in matching_metrics
            )

        plan = store.execution(exec_id).get().physicalPlanDescription()
        return Execution(
            plan,
            sum_metric("Scan parquet", "output rows"),
            sum_metric("Exchange", "shuffle records written"),
        )

    previous_id = get_last_execution_id()
    action()
    return [
        get_execution(exec_id)
        for exec_id in range(previous_id + 1, get_last_execution_id() + 1)
    ]
