"""Graph algorithms implemented as iterative joins. Edges have ``source`` and ``target`` columns.

The number of iterations is logarithmic in the length of the longest chain. Each iteration is staged
to keep query plans small and limit recomputation after executor loss to one iteration. Checkpoints
are not enough: they preserve Spark's size estimate, which every join multiplies until the number
is so large that query planning stalls.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockmart.operators.skew import skew_join
from stockmart.sources.shared import Staging, checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with a representative node of its ``component``.

    Each iteration maps every node to the lowest-hash node within two hops, using a new seed, and
    merges nodes with the same representative. A star collapses in one iteration, a chain shrinks
    to about a third, and fully contracted components drop out. Based on randomised contraction
    (Bögeholz et al., ICDE 2020).
    """
    with Staging(edges.sparkSession) as staging:
        contractions = []
        for seed in count():
            edges = staging.stage(_normalize_edges(edges))
            if edges.isEmpty():
                break
            mapping = staging.stage(_compute_contraction(edges, seed))
            contractions.append(mapping)
            edges = _remap_nodes(
                _remap_nodes(edges, "source", mapping), "target", mapping
            )

        labels = edges.toDF("node", "component")
        for mapping in reversed(contractions):
            labels = _remap_nodes(mapping, "component", labels)
        return checkpoint(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        .distinct()
    )


def _compute_contraction(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    node, neighbour = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in adjacency.columns
    )
    one_hop_min = adjacency.groupBy("neighbour").agg(
        F.min(F.least(node, neighbour)).alias("first")
    )
    return (
        skew_join(adjacency, one_hop_min, ["neighbour"], "inner")
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
    joined = skew_join(df, mapping.toDF(column, "_moved_to"), [column], "left")
    return joined.withColumn(column, F.coalesce("_moved_to", column)).drop("_moved_to")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every reachable ``target``."""
    return _compute_transitive_closure(edges, F.min)


def longest_paths(edges: DataFrame) -> DataFrame:
    """Like ``shortest_paths``, but return the maximum ``hops``. The graph must be acyclic."""
    return _compute_transitive_closure(edges, F.max)


def _compute_transitive_closure(
    edges: DataFrame, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Compute the closure by path doubling, extending paths at the current length bound."""
    with Staging(edges.sparkSession) as staging:
        paths = staging.stage(
            edges.distinct().withColumn("hops", F.lit(1).cast("bigint"))
        )
        for iteration in count():
            frontier = paths.filter(F.col("hops") == 2**iteration)
            if frontier.isEmpty():
                return checkpoint(paths)
            extended = (
                frontier.toDF("source", "via", "first_leg")
                .join(paths.toDF("via", "target", "second_leg"), "via")
                .selectExpr("source", "target", "first_leg + second_leg AS hops")
            )
            paths = staging.stage(
                paths.union(extended)
                .groupBy("source", "target")
                .agg(agg_func("hops").alias("hops"))
            )
