"""Measure data skipping using the scan metrics of the physical plan."""

from __future__ import annotations

from pyspark.sql import DataFrame


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows its file scans output before post-scan filters."""
    # Metrics accumulate across executions of a plan, so build a new plan for each measurement.
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return _sum_scanned_rows(execution.executedPlan())


def _sum_scanned_rows(node) -> int:
    node_type = node.getClass().getSimpleName()
    if node_type in ("FileSourceScanExec", "BatchScanExec"):
        return node.metrics().apply("numOutputRows").value()
    if node_type == "AdaptiveSparkPlanExec":
        return _sum_scanned_rows(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _sum_scanned_rows(node.plan())
    children = node.children()
    return sum(_sum_scanned_rows(children.apply(i)) for i in range(children.size()))
