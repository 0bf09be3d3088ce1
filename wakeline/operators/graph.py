"""Graph algorithms as iterative joins. Each iteration is materialized to shared storage to truncate lineage,
so losing an executor costs only one iteration. A graph is a DataFrame of undirected edges, ``a`` and ``b``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from wakeline.operators.joins import lookup_join, materialize_unless_small
from wakeline.runtime.scratch import materialize, scratch_path


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of the node in ``node_col``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled to the lowest-hash
    node among itself and its neighbours, and self-loops are dropped. The graph shrinks by a roughly constant
    factor per iteration, so even a long chain converges in a logarithmic number of iterations.
    """
    label_mappings = []
    edges = _simple_graph(edges)
    while not edges.isEmpty():
        label_mapping = materialize_unless_small(
            _min_hash_neighbours(edges, seed=len(label_mappings))
        )
        label_mappings.append(label_mapping)
        edges = _simple_graph(
            _relabel_nodes(
                _relabel_nodes(edges, "a", label_mapping), "b", label_mapping
            )
        )

    labelled_nodes = nodes.withColumn("component", col(node_col))
    if not label_mappings:
        return labelled_nodes
    final_mapping = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        final_mapping = _relabel_nodes(label_mapping, "name", final_mapping)
    return _relabel_nodes(labelled_nodes, "component", final_mapping)


def nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` (lowest on ties) and the distance in ``hops``.

    Runs a multi-source breadth-first search. In an undirected graph, any visited neighbour of the frontier
    is in the current or previous level, so older levels are not read again.
    """
    spark = sources.sparkSession
    levels_path = scratch_path(spark, "levels")

    def materialize_level(level: DataFrame, hops: int) -> DataFrame:
        level.write.parquet(f"{levels_path}/hops={hops}")
        return spark.read.schema(level.schema).parquet(f"{levels_path}/hops={hops}")

    neighbours = _symmetrize_edges(materialize(edges.select("a", "b")))
    hops = 0
    frontier = materialize_level(
        sources.select("node", col("node").alias("source")).distinct(), hops
    )
    visited = frontier
    while not frontier.isEmpty():
        hops += 1
        candidates = (
            lookup_join(neighbours, frontier, ["node"], "inner")
            .groupBy(col("neighbour").alias("node"))
            .agg(F.min("source").alias("source"))
        )
        level = materialize_level(candidates.join(visited, "node", "left_anti"), hops)
        frontier, visited = level, frontier.unionByName(level)
    return spark.read.schema(f"{frontier.schema.toDDL()}, hops int").parquet(
        levels_path
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"))


def _simple_graph(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(col("a") != col("b")).distinct())


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its representative, ``name``: the lowest-hash node among itself and its neighbours."""
    node_hash, neighbour_hash = (
        xxhash64(lit(seed), name) for name in ("node", "neighbour")
    )
    representative = when(neighbour_hash < node_hash, col("neighbour")).otherwise(
        col("node")
    )
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(min_by("neighbour", neighbour_hash).alias("neighbour"))
    )
    return min_neighbours.select("node", representative.alias("name"))


def _relabel_nodes(df: DataFrame, node_col: str, label_mapping: DataFrame) -> DataFrame:
    new_labels = label_mapping.select(
        col("node").alias(node_col), col("name").alias("new_name")
    )
    joined = lookup_join(df, new_labels, [node_col])
    return joined.withColumn(node_col, coalesce("new_name", node_col)).drop("new_name")
