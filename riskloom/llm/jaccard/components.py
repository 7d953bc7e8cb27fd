"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    struct,
    when,
)

from riskloom.llm.frames import MaterializedTable, join_side, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its component's minimum node, ``root``. Roots get no row.

    Neighbours are only aggregated with min and max, so high-degree nodes do not cause skew. Each step maps one edge to
    one edge, so the edge count never grows. Materialize ``edges`` first if it is expensive to compute.
    """
    higher = greatest(*edges.columns).alias("node")
    lower = least(*edges.columns).alias("root")
    edges = edges.select(higher, lower).filter(col("node") != col("root"))
    while True:
        # The graph has converged to a set of stars once no node with a lower neighbour has a second neighbour.
        non_roots = MaterializedTable.of(
            _nodes_with_lower_neighbours(edges),
            24,
            unsettled=count_if(col("lowest") != col("highest")),
        )
        if not non_roots.measures["unsettled"]:
            return non_roots.rows.select("node", col("lowest").alias("root"))
        edges = store(_small_star(_large_star(edges, non_roots.join_side)), 16)


def _nodes_with_lower_neighbours(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has a lower neighbour, with its ``lowest`` and ``highest`` neighbours."""
    reversed_edge = struct(col("root").alias("node"), col("node").alias("root"))
    symmetric_edges = edges.select(inline(array(struct("node", "root"), reversed_edge)))
    min_max = symmetric_edges.groupBy("node").agg(
        F.min("root").alias("lowest"), F.max("root").alias("highest")
    )
    return min_max.filter(col("lowest") < col("node"))


def _large_star(edges: DataFrame, non_roots: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of that node and its neighbours."""
    joined = edges.join(
        non_roots.select(col("node").alias("root"), "lowest"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    joined = edges.join(
        join_side(edges.groupBy("node").agg(F.min("root").alias("lowest")), 24), "node"
    )
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(source_node.alias("node"), col("lowest").alias("root"))
