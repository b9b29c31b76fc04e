"""Helpers for inspecting Spark physical plans and shuffle statistics."""

from collections.abc import Iterator
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After ``collect``, this is the final adaptive plan."""
    with redirect_stdout(StringIO()) as output:
        rows.explain(mode=mode)
    return output.getvalue()


def shuffle_sizes(rows: DataFrame) -> list[list[int]]:
    """Run the query and return the bytes written per partition for each shuffle."""
    stages = (node for node, _ in _executed_nodes(rows) if _is_shuffle_with_stats(node))
    return list(map(_partition_bytes, stages))


def task_read_sizes(rows: DataFrame) -> list[list[int]]:
    """Run the query and return each shuffle's bytes read per task, after AQE splits partitions."""
    read_sizes = []
    for node, parent in _executed_nodes(rows):
        if _is_shuffle_with_stats(node) and parent.nodeName() == "AQEShuffleRead":
            read_sizes.append(
                [
                    _partition_spec_bytes(spec)
                    for spec in _seq_to_list(parent.partitionSpecs())
                ]
            )
        elif _is_shuffle_with_stats(node):
            read_sizes.append(_partition_bytes(node))
    return read_sizes


def _executed_nodes(rows: DataFrame) -> Iterator[tuple]:
    """Run the query and yield ``(node, parent)`` for each node in its final plan."""
    rows.toArrow()
    stack = [(rows._jdf.queryExecution().executedPlan().executedPlan(), None)]
    while stack:
        node, parent = stack.pop()
        yield node, parent
        subplans = [node.plan()] if node.nodeName().endswith("QueryStage") else []
        stack += ((child, node) for child in subplans + _seq_to_list(node.children()))


def _is_shuffle_with_stats(node) -> bool:
    return node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined()


def _partition_bytes(stage) -> list[int]:
    return list(stage.mapStats().get().bytesByPartitionId())


def _partition_spec_bytes(spec) -> int:
    size = spec.dataSize()
    return size if isinstance(size, int) else size.get()


def _seq_to_list(scala_seq) -> list:
    return list(map(scala_seq.apply, range(scala_seq.size())))
