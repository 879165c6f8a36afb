"""Upstream dependencies between tables. Names are matched exactly, without trimming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.operators.graph import longest_paths, shortest_paths
from stockmart.sources.tables import UnpartitionedTable


def register(
    dependencies: UnpartitionedTable, table_name: str, upstreams: Sequence[str]
) -> None:
    """Append a table's upstream list, even if it is already registered."""
    dependencies.append(
        dependencies.spark.range(1, numPartitions=1).select(
            F.lit(table_name).alias("table_name"),
            F.lit(",".join(upstreams)).alias("dependent_table_name"),
        )
    )


def explode_upstreams(dependencies_df: DataFrame) -> DataFrame:
    """Return one row per upstream list entry, including empty ones, with a 1-based ``ordinal``."""
    entries = F.posexplode(F.split("dependent_table_name", ",")).alias(
        "position", "upstream"
    )
    return dependencies_df.select("table_name", entries).select(
        "table_name",
        (F.col("position") + 1).cast("bigint").alias("ordinal"),
        "upstream",
    )


def primary_upstreams(dependencies_df: DataFrame) -> DataFrame:
    """Return the ``upstream`` that triggers each table.

    This is the first entry of the table's lexicographically smallest upstream list.
    """
    return dependencies_df.groupBy("table_name").agg(
        F.substring_index(F.min("dependent_table_name"), ",", 1).alias("upstream")
    )


def get_primary_upstream(dependencies_df: DataFrame, table_name: str) -> str | None:
    """Return a table's primary upstream, or None if it has no upstream list."""
    row = primary_upstreams(
        dependencies_df.filter(F.col("table_name") == table_name)
    ).first()
    return row.upstream if row else None


def transitive_closure(dependencies_df: DataFrame) -> DataFrame:
    """Return each table's direct and transitive upstreams, with the minimum ``hops`` to each."""
    return shortest_paths(_edges(dependencies_df)).toDF(
        "table_name", "upstream", "hops"
    )


def load_levels(dependencies_df: DataFrame) -> DataFrame:
    """Return each table's topological load level: the length of its longest upstream path.

    The level is null for a table that is ``on_cycle`` or depends on one that is.
    """
    edges_df = _edges(dependencies_df)
    closure_df = shortest_paths(edges_df)
    cyclic_df = closure_df.filter(F.col("source") == F.col("target")).select("target")
    blocked_df = (
        closure_df.join(cyclic_df, "target", "left_semi")
        .groupBy("source")
        .agg(F.bool_or(F.col("source") == F.col("target")).alias("on_cycle"))
    )
    depths_df = (
        longest_paths(edges_df.join(blocked_df, "source", "left_anti"))
        .groupBy("source")
        .agg(F.max("hops").alias("depth"))
    )
    nodes_df = (
        dependencies_df.select("table_name")
        .union(edges_df.select("target"))
        .toDF("source")
    )
    level = F.when(F.col("on_cycle").isNull(), F.coalesce("depth", F.lit(0)))
    return (
        nodes_df.distinct()
        .join(depths_df, "source", "left")
        .join(blocked_df, "source", "left")
        .select(
            F.col("source").alias("table_name"),
            level.alias("load_level"),
            F.coalesce("on_cycle", F.lit(False)).alias("on_cycle"),
        )
    )


def _edges(dependencies_df: DataFrame) -> DataFrame:
    upstreams_df = explode_upstreams(dependencies_df).filter(F.col("upstream") != "")
    return upstreams_df.selectExpr("table_name AS source", "upstream AS target")
