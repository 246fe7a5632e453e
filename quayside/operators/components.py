"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from quayside.operators.joins import lookup_join
from quayside.storage.scratch import materialize


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct ``(low, high)`` edges without self-loops, materialized to truncate the lineage."""
    ordered_edges = edges.select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    )
    return materialize(ordered_edges.filter(col("low") != col("high")).distinct())


def _choose_representatives(graph: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the node with the lowest sort key among itself and its neighbours.

    The first iteration orders by id, which contracts a star centred on its smallest id in one pass. Later
    iterations order by a reseeded hash, so convergence on long chains doesn't depend on node numbering.
    """

    def sort_key(node_col: str) -> Column:
        node_hash = xxhash64(lit(iteration), node_col) if iteration else lit(0)
        return struct(node_hash.alias("order"), col(node_col).alias("id"))

    candidates = graph.select(
        explode(array("low", "high")).alias("node"),
        least(sort_key("low"), sort_key("high")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another. The label is a member node's id.

    Each iteration merges nodes with the same representative. The graph shrinks by a constant factor and fully
    contracted components drop out, so the iteration count is logarithmic in the size of the largest component
    and total work is linear in the number of edges. Neighbours are only aggregated, never collected.
    """
    graph = _normalize_edges(edges, src_col, dst_col)
    contractions: list[DataFrame] = []
    while not graph.isEmpty():
        representatives = materialize(_choose_representatives(graph, len(contractions)))
        contractions.append(representatives)
        for endpoint in ("low", "high"):
            graph = lookup_join(
                graph,
                representatives.toDF(endpoint, f"{endpoint}_leader"),
                [endpoint],
                "inner",
            )
        graph = _normalize_edges(graph, "low_leader", "high_leader")

    labels = graph.limit(0).toDF("node", "component")
    for representatives in reversed(contractions):
        labels = lookup_join(
            representatives, labels.toDF("leader", "component"), ["leader"]
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels
