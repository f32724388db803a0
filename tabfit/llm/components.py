"""Connected components by iterative graph contraction, using only joins and aggregations."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.core.workspace import pin_as_parquet

# A fixed node ordering contracts any star graph within two iterations. Changing it periodically
# prevents a chain that happens to be sorted from shrinking by only one node per iteration.
_ITERATIONS_PER_ORDERING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for each node linked to another in ``edges`` (``left``, ``right``).

    Two nodes share a root if and only if they are connected. Each iteration labels every node with
    the minimum of itself and its neighbours, merges nodes with the same label, and drops self-loops.
    Edges of high-degree nodes are aggregated map-side before the shuffle, and both sides of every
    join are materialized so that adaptive query execution can split skewed partitions.
    """
    label_history = []
    edges = _normalize_edges(edges)
    for iteration in count():
        if edges.isEmpty():
            break
        label_history.append(
            _find_min_neighbours(edges, iteration // _ITERATIONS_PER_ORDERING)
        )
        for endpoint in ("left", "right"):
            edges = _relabel_nodes(edges, endpoint, label_history[-1])
        edges = _normalize_edges(edges)

    roots = label_history.pop() if label_history else edges.toDF("node", "root")
    for labels in reversed(label_history):
        roots = _relabel_nodes(labels, "root", roots)
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return pin_as_parquet(
        edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(name: str) -> Column:
        return F.xxhash64(F.lit(seed), name) if seed else F.col(name)

    min_node = F.when(sort_key("left") < sort_key("right"), F.col("left")).otherwise(
        F.col("right")
    )
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"), min_node.alias("first")
    )
    root = F.min_by("first", sort_key("first")).alias("root")
    return pin_as_parquet(candidates.groupBy("node").agg(root))


def _relabel_nodes(df: DataFrame, node_column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_column`` with its label, leaving unmatched nodes unchanged."""
    mapping = labels.toDF("origin", "target")
    joined = df.join(mapping, F.col(node_column) == F.col("origin"), "left")
    return joined.withColumn(node_column, F.coalesce("target", node_column)).select(
        *df.columns
    )
