"""Repair and retention jobs for the fact table. Each rewrites only the affected partitions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockmart.operators.dedup import deduplicate_by_order
from stockmart.operators.skew import skew_join
from stockmart.plans.dimensions import Dimensions
from stockmart.plans.fact_rows import add_row_hash
from stockmart.schemas import FACT, PUBLISHED_FACT, ROW_HASH, STOCK_KEY
from stockmart.sources.shared import Staging, checkpoint
from stockmart.sources.tables import DatePartitionedTable, UnpartitionedTable
from stockmart.sources.warehouse import Warehouse

# Eight years, leap days included.
RETENTION_DAYS = 2922


def drop_expired_partitions(
    fact: DatePartitionedTable, today: date, retention_days: int = RETENTION_DAYS
) -> set[date]:
    """Drop partitions at least ``retention_days`` old and return their dates. No rows are read."""
    cutoff_date = today - timedelta(days=retention_days)
    expired_partitions = {day for day in fact.partitions() if day <= cutoff_date}
    fact.drop_partitions(expired_partitions)
    return expired_partitions


def restate_keys(fact: DatePartitionedTable, dimensions: Dimensions) -> DataFrame:
    """Refresh every row's site and item surrogate keys, and return the rows whose keys changed.

    Row hashes are recomputed so the next load does not mistake an unchanged row for an update.
    """
    dimensions = dimensions.unambiguous()
    changed_df = checkpoint(
        _with_current_keys(fact.read(), dimensions)
        .filter(_keys_changed())
        .selectExpr(
            *STOCK_KEY,
            "old_site_sk",
            "distribution_center_sk AS new_site_sk",
            "old_item_sk",
            "item_sk AS new_item_sk",
            fact.dated_by,
        )
    )
    partitions = fact.partitions_of(changed_df)
    if partitions:
        fact.rewrite(
            add_row_hash(
                _with_current_keys(fact.read_partitions(partitions), dimensions)
            )
        )
    return changed_df.drop(fact.dated_by)


def _with_current_keys(fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    column_renames = {"distribution_center_sk": "old_site_sk", "item_sk": "old_item_sk"}
    return (
        fact_df.withColumnsRenamed(column_renames)
        .transform(dimensions.lookup_site_key)
        .transform(dimensions.lookup_item_key)
    )


def _keys_changed() -> Column:
    same_site = F.col("old_site_sk") == F.col("distribution_center_sk")
    return ~(same_site & F.col("old_item_sk").eqNullSafe(F.col("item_sk")))


def get_duplicate_quarantine_table(warehouse: Warehouse) -> UnpartitionedTable:
    """Return the quarantine table used by ``remove_duplicates``."""
    return warehouse.table(UnpartitionedTable, "fact_stock_duplicates", FACT)


def remove_duplicates(warehouse: Warehouse) -> DataFrame:
    """Keep the latest row per stock key, and return the retained row for each duplicated key.

    Duplicates are quarantined before they are removed from the fact table, so a failure loses no
    data. A rerun does not append rows that are already quarantined.
    """
    fact = warehouse.fact
    duplicate_keys_df = (
        fact.read().groupBy(*STOCK_KEY).count().filter(F.col("count") > 1)
    )
    with Staging(warehouse.spark) as staging:
        # The row number distinguishes exact duplicates. It is stable once staged.
        duplicates_df = staging.stage(
            skew_join(fact.read(), duplicate_keys_df, STOCK_KEY, "left_semi").select(
                *PUBLISHED_FACT.names,
                ROW_HASH,
                F.monotonically_increasing_id().alias("row_number"),
            )
        )
        latest_df = checkpoint(
            deduplicate_by_order(
                duplicates_df,
                STOCK_KEY,
                ["updated_datetime", "pz_updated_date"],
                "rivals",
            )
        )
        removed_df = duplicates_df.join(
            latest_df.select("row_number"), "row_number", "left_anti"
        )
        partitions = fact.partitions_of(removed_df)
        if partitions:
            quarantine = get_duplicate_quarantine_table(warehouse)
            quarantine.append(
                removed_df.select(FACT.names).exceptAll(quarantine.read())
            )
            unique_df = skew_join(
                fact.read_partitions(partitions), latest_df, STOCK_KEY, "left_anti"
            )
            retained_df = latest_df.filter(fact.belongs_in(partitions)).select(
                FACT.names
            )
            fact.rewrite(unique_df.unionByName(retained_df), vacate=partitions)
    return latest_df.select(
        *PUBLISHED_FACT.names, (F.col("rivals") - 1).alias("removed_rows")
    )
