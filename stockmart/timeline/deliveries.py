"""Version history per stock key in file delivery order, the order the merge applies it.

The feed is deduplicated to versions first, so a key's window has at most one row per file.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockmart.functions.changes import changed_columns
from stockmart.plans.feed import versions
from stockmart.schemas import FEED_PAYLOAD, FILE_KEY, STOCK_KEY


def build_change_log(accepted: DataFrame) -> DataFrame:
    """Return each key's first version and every later version that changes a payload column."""
    old, new = F.col("old"), F.col("new")
    changes = changed_columns("old", "new", FEED_PAYLOAD)
    return (
        versions(accepted)
        .select(*STOCK_KEY, *FILE_KEY, F.struct(*FEED_PAYLOAD).alias("new"))
        .withColumn("old", F.lag(new).over(_file_order_window()))
        .select(
            *STOCK_KEY,
            *FILE_KEY,
            F.when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            F.when(old.isNotNull(), changes).alias("changed_columns"),
            old["qty"].alias("old_qty"),
            new["qty"].alias("new_qty"),
        )
        .filter(~F.col("changed_columns").eqNullSafe(""))
    )


def find_stale_versions(accepted: DataFrame) -> DataFrame:
    """Find versions delivered after a newer one. ``is_last`` flags those that no later file replaces."""
    window = _file_order_window()
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        versions(accepted)
        .select(
            *STOCK_KEY,
            *FILE_KEY,
            "updatetime",
            F.max("updatetime").over(preceding_window).alias("newest_before"),
            F.lead("batch_id").over(window).isNull().alias("is_last"),
        )
        .filter(F.col("updatetime") < F.col("newest_before"))
    )


def _file_order_window() -> WindowSpec:
    return Window.partitionBy(F.xxhash64(*STOCK_KEY), *STOCK_KEY).orderBy(*FILE_KEY)
