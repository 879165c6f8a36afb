"""Per-file report for a catch-up run."""

from itertools import chain, count, repeat

from pyspark.sql import DataFrame

from stockmart.loads.catch_up import CatchUpError, catch_up, find_backlog
from stockmart.plans import feed
from stockmart.run import Run
from stockmart.schemas import BIGINT, FEED_NAME, FILE_KEY, STRING, build_stock_schema
from stockmart.sources.inputs import Inputs, create_small_df
from stockmart.sources.warehouse import Warehouse

_MERGE_COUNT_COLUMNS = ["inserted_rows", "updated_rows", "fact_rows"]
_FEED_COUNT_COLUMNS = ["feed_rows", "accepted_rows"]
_REPORT_SCHEMA = build_stock_schema(
    *FILE_KEY,
    ordinal=BIGINT,
    outcome=STRING,
    **dict.fromkeys(_MERGE_COUNT_COLUMNS, BIGINT)
)


def catch_up_with_report(warehouse: Warehouse, inputs: Inputs, run: Run) -> DataFrame:
    """Run the catch-up job and return one row per backlog file. Rejections are reported, not raised.

    ``outcome`` is 'loaded', 'refused' or 'not_reached'. ``fact_rows`` is the table's row count after
    that file. Files are merged one at a time, but each affected partition is rewritten only once.
    """
    backlog = find_backlog(warehouse)
    fact_row_count = warehouse.fact.read().count()
    try:
        completed_merges = catch_up(warehouse, inputs, run, single_write=True)
    except CatchUpError as error:
        completed_merges = error.done

    loaded = [
        ("loaded", result.inserted, result.updated)
        for result in completed_merges
        for _ in result.files
    ]
    outcomes = chain(loaded, [("refused", 0, 0)], repeat(("not_reached", 0, 0)))
    report_rows = []
    for ordinal, file, (outcome, inserted, updated) in zip(count(1), backlog, outcomes):
        fact_row_count += inserted
        report_rows.append((*file, ordinal, outcome, inserted, updated, fact_row_count))

    feed_counts_df = feed.count_rows_per_file(
        feed.filter_by_files(inputs.read(FEED_NAME), backlog), run.today
    )
    return (
        create_small_df(warehouse.spark, _REPORT_SCHEMA, report_rows)
        .join(feed_counts_df, FILE_KEY, "left")
        .fillna(0, _FEED_COUNT_COLUMNS)
        .select(
            *FILE_KEY, "ordinal", "outcome", *_FEED_COUNT_COLUMNS, *_MERGE_COUNT_COLUMNS
        )
    )
