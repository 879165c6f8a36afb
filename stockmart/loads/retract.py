"""Roll back bad batches from the fact table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.control import ledger
from stockmart.functions.times import time_literal
from stockmart.operators.dedup import deduplicate_by_order
from stockmart.operators.key_filter import build_bloom_filter
from stockmart.operators.skew import skew_join
from stockmart.plans import fact_rows, feed
from stockmart.plans.dimensions import Dimensions
from stockmart.run import Run
from stockmart.schemas import (
    FACT,
    FACT_NAME,
    FEED_NAME,
    FILE_KEY,
    INSERT_ONLY_COLUMNS,
    STOCK_KEY,
)
from stockmart.sources.inputs import Inputs
from stockmart.sources.shared import Staging, checkpoint
from stockmart.sources.warehouse import Warehouse


def retract(
    warehouse: Warehouse,
    inputs: Inputs,
    batch_ids: Collection[int],
    run: Run,
    since: date | None = None,
) -> DataFrame:
    """Roll back the batches and return each row they last wrote, with the ``action`` taken.

    A row is 'restored' from its key's latest version in the other loaded files. If there is none, it
    is 'deleted' if it was inserted on or after ``since`` (default: the earliest retracted file's
    date). Older rows are 'unrecoverable' and left in place. The ledger is unchanged, so the
    retracted batches are not reloaded.
    """
    fact = warehouse.fact
    is_retracted = F.col("batch_id").isin(list(batch_ids))
    loaded_files = ledger.get_recorded_files(warehouse.ledger.read(), FACT_NAME)
    valid_files = [file for file in loaded_files if file.batch_id not in batch_ids]
    batch_dates = [
        file.file_time.date() for file in loaded_files if file.batch_id in batch_ids
    ]
    is_new = F.col("pz_created_date") >= time_literal(
        since or min(batch_dates, default=date.max)
    )

    with Staging(warehouse.spark) as staging:
        retracted_df = staging.stage(fact.read().filter(is_retracted))
        feed_df = feed.filter_by_files(
            feed.accepted(inputs.read(FEED_NAME), run.today), valid_files
        )
        feed_df = feed_df.filter(build_bloom_filter(retracted_df.select(STOCK_KEY)))
        latest_df = deduplicate_by_order(feed_df, STOCK_KEY, [*FILE_KEY, "ingest_date"])
        valid_df = staging.stage(
            fact_rows.build_from_feed(
                latest_df, Dimensions.read(inputs).unambiguous(), run
            )
        )

        insert_only_df = retracted_df.select(*STOCK_KEY, *INSERT_ONLY_COLUMNS)
        restored_df = skew_join(
            insert_only_df, valid_df.drop(*INSERT_ONLY_COLUMNS), STOCK_KEY, "inner"
        )
        unmatched_df = skew_join(
            retracted_df, valid_df.select(STOCK_KEY), STOCK_KEY, "left_anti"
        )
        result_df = checkpoint(
            restored_df.select(*FACT.names, F.lit("restored").alias("action")).union(
                unmatched_df.select(
                    *FACT.names, F.when(is_new, "deleted").otherwise("unrecoverable")
                )
            )
        )
    partitions = fact.partitions_of(result_df.filter("action != 'unrecoverable'"))
    if partitions:
        retained_df = (
            result_df.filter("action != 'deleted'")
            .filter(fact.belongs_in(partitions))
            .drop("action")
        )
        fact.rewrite(
            fact.read_partitions(partitions)
            .filter(~is_retracted)
            .unionByName(retained_df),
            vacate=partitions,
        )
    return result_df
