"""Backfill feed files skipped by the hourly job."""

from pyspark.sql import DataFrame

from stockmart.control import ledger
from stockmart.loads.upsert import plan_upsert
from stockmart.operators.dedup import deduplicate_by_order
from stockmart.plans import fact_rows, feed
from stockmart.plans.dimensions import Dimensions
from stockmart.run import Run
from stockmart.schemas import FEED_NAME, FILE_KEY, STOCK_KEY
from stockmart.sources.inputs import Inputs
from stockmart.sources.shared import Staging, checkpoint
from stockmart.sources.warehouse import Warehouse


def backfill(warehouse: Warehouse, inputs: Inputs, run: Run) -> DataFrame:
    """Load all skipped files, record them in the ledger and return the inserted or updated rows.

    Later files have already been loaded, so the latest skipped version of each key only
    overwrites existing rows that are older than it.
    """
    started_at = run.clock()
    skipped_files = ledger.get_files_in_state(warehouse.ledger.read(), ledger.SKIPPED)
    feed_df = feed.filter_by_files(
        feed.accepted(inputs.read(FEED_NAME), run.today), skipped_files
    )
    latest_df = deduplicate_by_order(
        feed.versions(feed_df), STOCK_KEY, ["updatetime", *FILE_KEY]
    )
    dimensions = Dimensions.read(inputs).unambiguous()

    with Staging(warehouse.spark) as staging:
        incoming_df = staging.stage(
            fact_rows.build_from_feed(latest_df, dimensions, run)
        )
        upsert = plan_upsert(
            warehouse.fact, incoming_df, staging, fact_rows.MERGE_WHEN_NEWER
        )
        changed_df = checkpoint(upsert.changed_rows())
        upsert.write()
    ledger.append_audit(warehouse.ledger, skipped_files, started_at, run.clock())
    return changed_df
