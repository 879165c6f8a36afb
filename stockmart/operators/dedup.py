"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the greatest row per key by ``order``, breaking ties on the other columns left to right.

    Null sorts lowest and NaN highest. Every column is compared, so the result does not depend on
    input order or partitioning. ``count_as`` names an optional column for the key's row count.
    Partial aggregation means each task shuffles only one row per key, however many it reads.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order, *df.columns]) if name not in keys
    ]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    # Structs require a sort-based aggregate. A leading hash resolves most comparisons immediately.
    deduplicated = df.groupBy(F.xxhash64(*keys), *keys).agg(
        F.max(F.struct(*sort_cols)).alias("_best"), *count_exprs
    )
    columns = [name if name in keys else f"_best.{name}" for name in df.columns]
    return deduplicated.selectExpr(*columns, *([count_as] if count_as else []))
