"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter, and no
component has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from envspark.operators.skew import salted_join
from envspark.workspace import write_scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from undirected edges (``a``, ``b``).

    Return each ``node`` with its ``root``, the smallest node in its component. Nodes that are their
    own root are omitted.
    """
    directed_edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    current_edges = write_scratch_table(directed_edges.distinct())
    while not _has_converged(current_edges):
        current_edges = write_scratch_table(_small_star(_large_star(current_edges)))
    return current_edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        salted_join(edges, min_neighbours, ["root"], spread_by="node", how="left")
        .select("node", coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        salted_join(edges, _get_min_neighbours(edges), ["node"], spread_by="root")
        .select(source_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one outgoing edge and no incoming edges."""
    return (
        edges.unpivot([], ["node", "root"], "role", "end")
        .groupBy("end")
        .agg(
            bool_or(col("role") == "node").alias("has_root"), count("*").alias("links")
        )
        .filter(col("has_root") & (col("links") > 1))
        .isEmpty()
    )
