"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from cardsieve.operators.keyed import broadcast_if_small, lookup_join
from cardsieve.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of ``edges``, ignoring self-loops.

    ``edges`` has the non-null columns ``node`` and ``neighbour``; a component is identified by one of its
    nodes. Each iteration merges every node into the node with the smallest hash within two hops, using a new seed.
    The graph shrinks by a constant factor regardless of topology, so long chains take a logarithmic number of
    iterations and hubs collapse in one.
    """
    mappings = []
    graph = _symmetrize_edges(edges)
    while edge_count := graph.count():
        mapping = materialize(
            _pick_random_representatives(graph, edge_count, draw=len(mappings))
        )
        mappings.append(broadcast_if_small(mapping, edge_count))
        graph = _symmetrize_edges(
            _relabel_nodes(
                _relabel_nodes(graph, "node", mappings[-1]), "neighbour", mappings[-1]
            )
        )

    # Compose the mappings in reverse, smallest first, so the full node set is joined only once.
    components = (
        mappings.pop()
        if mappings
        else graph.select("node", col("node").alias("component"))
    )
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("node <> neighbour")
    return materialize(
        non_loop_edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        ).distinct()
    )


def _pick_random_representatives(
    graph: DataFrame, edge_count: int, draw: int
) -> DataFrame:
    def pick_min_hash_node(edges: DataFrame) -> DataFrame:
        candidates = edges.select(
            "node", explode(array("node", "neighbour")).alias("candidate")
        )
        candidate_hash = xxhash64("candidate", lit(draw))
        return candidates.groupBy("node").agg(
            min_by("candidate", candidate_hash).alias("component")
        )

    one_hop_mapping = broadcast_if_small(pick_min_hash_node(graph), edge_count)
    return pick_min_hash_node(_relabel_nodes(graph, "neighbour", one_hop_mapping))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative in ``mapping``. Unmapped nodes are unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "merged_into"), [column])
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )
