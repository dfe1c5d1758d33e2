"""Extract shuffle metrics from a DataFrame's executed plan."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame


class Shuffle(NamedTuple):
    columns: dict[str, str]
    n_rows: int


def collect_shuffles(df: DataFrame) -> list[Shuffle]:
    """Execute a DataFrame and return the column names, types and row count of each shuffle."""
    df.collect()
    return list(_iter_shuffles(df._jdf.queryExecution().executedPlan()))


def _iter_shuffles(node) -> Iterator[Shuffle]:
    node_name = node.nodeName()
    if node_name == "AdaptiveSparkPlan":
        yield from _iter_shuffles(node.executedPlan())
    elif node_name.endswith("QueryStage"):
        yield from _iter_shuffles(node.plan())
    elif node_name == "Exchange":
        columns = {
            attr.name(): attr.dataType().typeName()
            for attr in _scala_seq_to_list(node.output())
        }
        yield Shuffle(columns, node.metrics().apply("shuffleRecordsWritten").value())
    for child in _scala_seq_to_list(node.children()):
        yield from _iter_shuffles(child)


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]
