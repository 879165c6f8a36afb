"""Data quality checks on the fact table: unenforced constraints and rows left stale by merges."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.functions.changes import changed_columns
from stockmart.functions.keys import UNKNOWN
from stockmart.functions.numbers import total
from stockmart.operators.skew import add_group_aggregates
from stockmart.plans.dimensions import DATE_KEYS, TIME_KEYS, Dimensions
from stockmart.schemas import (
    CENTER,
    FILE_KEY,
    KNOWN_PARENT_TYPES,
    KNOWN_STATUSES,
    RECORD_KEY,
    ROW_HASH,
    STOCK_KEY,
    TRACKED_COLUMNS,
)


def check_integrity(fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count rows per centre with duplicate keys, invalid values, or unresolved or orphaned keys."""
    flagged_df = (
        fact_df.transform(
            _flag_orphans, "site", ["distribution_center_sk"], dimensions.sites.versions
        )
        .transform(_flag_orphans, "item", ["item_sk"], dimensions.items.versions)
        .transform(_flag_orphans, "date", DATE_KEYS, dimensions.calendar)
        .transform(_flag_orphans, "time", TIME_KEYS, dimensions.clock)
    )
    is_unknown_site = F.col("distribution_center_sk") == UNKNOWN
    violations = {
        "bad_status": ~F.col("stock_status").isin(KNOWN_STATUSES),
        "bad_parent_type": ~F.col("parent_type").isin(KNOWN_PARENT_TYPES),
        "unresolved": is_unknown_site | F.col("item_sk").isNull(),
        "orphan_site": F.col("orphan_site") & ~is_unknown_site,
        "orphan_item": F.col("orphan_item"),
        "orphan_date": F.col("orphan_date"),
        "orphan_time": F.col("orphan_time"),
    }
    return (
        flagged_df.groupBy(*STOCK_KEY)
        .agg(
            F.count("*").alias("rows"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
        )
        .groupBy(CENTER)
        .agg(
            total("rows").alias("row_count"),
            total("rows", where=F.col("rows") > 1).alias("repeated_key"),
            *[total(name).alias(name) for name in violations],
        )
    )


def _flag_orphans(
    rows: DataFrame, kind: str, keys: Iterable[str], dimension: DataFrame
) -> DataFrame:
    """Add ``orphan_<kind>``, true if any non-null foreign key is missing from the dimension."""
    orphan_conditions = []
    for key in keys:
        dim_keys_df = dimension.select(F.col("surrogate_key").alias(f"listed_{key}"))
        rows = rows.join(dim_keys_df, F.col(key) == F.col(f"listed_{key}"), "left")
        orphan_conditions.append(
            F.col(key).isNotNull() & F.col(f"listed_{key}").isNull()
        )
    return rows.withColumn(f"orphan_{kind}", reduce(or_, orphan_conditions))


def find_superseded_rows(fact_df: DataFrame) -> DataFrame:
    """Find rows superseded by a later status of the same record, which double-count stock."""
    dated_df = fact_df.filter(F.col("updated_datetime").isNotNull()).select(
        *STOCK_KEY, "stock_qty", "updated_datetime"
    )
    aggregates = [
        F.max(F.struct("updated_datetime", "stock_status")).alias("latest"),
        (F.min("stock_status") != F.max("stock_status")).alias("moved"),
    ]
    return (
        add_group_aggregates(dated_df, RECORD_KEY, aggregates, having=F.col("moved"))
        .selectExpr(
            *dated_df.columns,
            "latest.stock_status AS latest_status",
            "latest.updated_datetime AS latest_datetime",
        )
        .filter("stock_status != latest_status AND updated_datetime < latest_datetime")
    )


def find_hash_collisions(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Find incoming and stored row pairs with the same key and hash but different tracked values."""
    join_keys = [*STOCK_KEY, ROW_HASH]
    new_df = incoming_df.select(
        *join_keys, *FILE_KEY, F.struct(*TRACKED_COLUMNS).alias("new")
    )
    old_df = stored_df.select(*join_keys, F.struct(*TRACKED_COLUMNS).alias("old"))
    return (
        new_df.join(old_df, join_keys)
        .filter(F.col("old") != F.col("new"))
        .select(
            *FILE_KEY,
            *STOCK_KEY,
            F.col("old.stock_qty").alias("stored_qty"),
            F.col("new.stock_qty").alias("new_qty"),
            changed_columns("old", "new", TRACKED_COLUMNS).alias("changed_columns"),
        )
    )
