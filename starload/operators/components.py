"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.joins import lookup, pin_and_weigh
from starload.scratch import materialize, materialize_with_metrics


def with_connected_component(
    nodes: DataFrame, node_column: str, edges: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the smallest id in each node's connected component, including its own.

    ``edges`` has two id columns. Each iteration attaches every node to its smallest neighbour,
    compresses the paths of the resulting trees and contracts each tree into its root. The numbers
    of iterations and compression steps are logarithmic in component size, so long chains are cheap.
    High-degree nodes only pass through aggregations and lookups, which tolerate skew.
    """
    edges, edge_bytes = _deduplicate_links(edges)
    roots = edges.limit(0).toDF("node", "parent")
    while edge_bytes:
        parents, parent_bytes = _compress_paths(
            edges.groupBy("high").agg(F.min("low")).toDF("node", "parent")
        )
        roots = materialize(
            _replace_with_parents(roots, "parent", parents, parent_bytes).unionByName(
                parents
            )
        )
        edges = _replace_with_parents(
            _replace_with_parents(edges, "high", parents, parent_bytes),
            "low",
            parents,
            parent_bytes,
        )
        edges, edge_bytes = _deduplicate_links(edges)
    return _replace_with_parents(
        nodes.withColumn(output_column, F.col(node_column)), output_column, roots
    )


def _deduplicate_links(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    return pin_and_weigh(
        normalized_edges.filter(F.col("high") != F.col("low")).distinct()
    )


def _compress_paths(parents: DataFrame) -> tuple[DataFrame, int]:
    """Point every node of a forest at its root by pointer jumping, halving the depth each iteration."""
    parents, parent_bytes = pin_and_weigh(parents)
    while True:
        updated = _replace_with_parents(
            parents.withColumn("before", F.col("parent")),
            "parent",
            parents,
            parent_bytes,
        )
        updated, metrics = materialize_with_metrics(
            updated, moved=F.count_if(F.col("parent") != F.col("before"))
        )
        if not metrics["moved"]:
            return parents, parent_bytes
        parents = updated.drop("before")


def _replace_with_parents(
    df: DataFrame, column: str, parents: DataFrame, parent_bytes: int | None = None
) -> DataFrame:
    """Replace each id in ``column`` with its parent id, if it has one."""
    joined = lookup(
        df, parents.toDF(column, "_parent"), [column], table_bytes=parent_bytes
    )
    return joined.withColumn(column, F.coalesce("_parent", column)).select(*df.columns)
