"""Running totals over groups of any size, without shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockmart.sources.shared import checkpoint

_CHUNK = "_chunk"


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    chunk: Column | None = None,
    until: Column | None = None,
) -> DataFrame:
    """Add ``<name>_before`` (the sum of preceding rows in the group) and ``<name>_total`` (the
    group total) for each amount. Keys and amounts must not be null.

    Each group is split into consecutive chunks. Rows are summed within their chunk, and only one
    subtotal per chunk enters the group-level window. ``chunk`` gives the chunk number and must be
    non-decreasing in ``order``. If omitted, range partitioning creates evenly sized chunks, at the
    cost of a checkpoint to keep their boundaries stable.

    ``until`` is a stop condition on the added columns and must remain true once met. Rows that
    meet it are dropped, and chunks entirely past that point are pruned before sorting.
    """
    if chunk is None:
        range_partitioned = df.repartitionByRange(*keys, *order)
        chunked = checkpoint(
            range_partitioned.withColumn(_CHUNK, F.spark_partition_id())
        )
    else:
        chunked = df.withColumn(_CHUNK, chunk)
    before_cutoff = F.lit(True) if until is None else ~until

    group_window = Window.partitionBy(*keys).orderBy(_CHUNK)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        chunked.groupBy(*keys, _CHUNK)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *keys,
            _CHUNK,
            *[
                (F.sum(name).over(running_window) - F.col(name)).alias(f"{name}_before")
                for name in amounts
            ],
            *[
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in amounts
            ],
        )
    )

    chunk_window = (
        Window.partitionBy(*keys, _CHUNK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        f"{name}_before": F.col(f"{name}_before")
        + F.sum(amount).over(chunk_window)
        - amount
        for name, amount in amounts.items()
    }
    return (
        chunked.join(offsets.filter(before_cutoff), [*keys, _CHUNK])
        .withColumns(prefix_sums)
        .filter(before_cutoff)
        .drop(_CHUNK)
    )
