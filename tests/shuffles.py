"""Helpers for inspecting the physical plans and shuffle metrics of a job's writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def collect_executed_plan_nodes(df: DataFrame) -> list:
    """Execute ``df`` and return every node of its executed plan."""
    df.collect()
    return list(_walk_plan(df._jdf.queryExecution().executedPlan()))


@contextmanager
def shuffled_while_writing(column: str) -> Iterator[list[int]]:
    """Record the row count of each shuffle containing ``column`` for Parquet writes in the block."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_with_metrics(writer: DataFrameWriter, *args, **kwargs) -> None:
        for node in collect_executed_plan_nodes(writer._df):
            if node.nodeName() == "Exchange" and column in list(
                node.schema().fieldNames()
            ):
                row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_with_metrics):
        yield row_counts


def _walk_plan(plan) -> Iterator:
    yield plan
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for index in range(children.size()):
        yield from _walk_plan(children.apply(index))
