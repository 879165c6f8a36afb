"""Hourly catch-up job: find pending files in the ledger, load them and write audit records.

A merge and its ledger entry are separate writes, in that order. A failure between the two leaves
the file pending, so the next run replays it. The replay is idempotent if the file is deduplicated
or has one row per key. A file that inserted conflicting rows for a key is rejected on replay.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date, datetime
from functools import cache
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.control import daily_counts, dependencies, ledger
from stockmart.errors import LoadRefused
from stockmart.loads.upsert import UpsertPlan, plan_upsert
from stockmart.operators.key_filter import build_bloom_filter
from stockmart.plans import fact_rows, feed
from stockmart.plans.feed import FeedFile
from stockmart.run import Run
from stockmart.schemas import (
    FACT_NAME,
    FEED_NAME,
    FILE_KEY,
    INSERT_ONLY_COLUMNS,
    ROW_HASH,
    STOCK_KEY,
)
from stockmart.sources.inputs import Inputs
from stockmart.sources.shared import Staging
from stockmart.sources.tables import PLACE, DatePartitionedTable
from stockmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class MergeResult(NamedTuple):
    """The files in one merge and the number of rows inserted and updated."""

    files: Sequence[FeedFile]
    inserted: int
    updated: int


class CatchUpError(LoadRefused):
    """A file was rejected, so no later file was attempted.

    ``done`` holds the earlier merges, which are complete and recorded in the ledger.
    """

    def __init__(
        self, file: FeedFile, done: Sequence[MergeResult], reason: LoadRefused
    ):
        super().__init__(f"{file} was refused: {reason}")
        self.file = file
        self.done = done


def find_backlog(warehouse: Warehouse, include_skipped: bool = False) -> list[FeedFile]:
    """Return the pending files from the fact table's registered upstream, in load order.

    ``include_skipped`` adds unrecorded files at or below the watermark. These overwrite existing
    rows regardless of age; use ``backfill`` to load them without overwriting newer stock data.
    """
    upstream = dependencies.get_primary_upstream(
        warehouse.dependencies.read(), FACT_NAME
    )
    if upstream is None:
        logger.warning(
            "%s has no registered upstream, so nothing is pending", FACT_NAME
        )
        return []
    states = [ledger.PENDING, ledger.SKIPPED] if include_skipped else [ledger.PENDING]
    return ledger.get_files_in_state(
        warehouse.ledger.read(), *states, upstream=upstream
    )


def catch_up(
    warehouse: Warehouse,
    inputs: Inputs,
    run: Run,
    *,
    deduplicate: bool = False,
    files_per_merge: int = 1,
    include_skipped: bool = False,
    single_write: bool = False,
    after_merge: Callable[[MergeResult], None] | None = None,
) -> list[MergeResult]:
    """Merge the backlog into the fact table. Raises ``CatchUpError`` at the first rejected file.

    Surrogate keys are resolved once per feed row, and unchanged partitions are scanned and counted
    once. With ``deduplicate``, files from the same date can share a merge: the fact table and counts
    are the same, but each affected partition is rewritten only once. ``after_merge`` is called
    after each merge, before its ledger entries are written.

    ``single_write`` merges each file into a staged copy of the affected rows, then writes the fact
    table once and updates the ledger. The result is the same, but a crashed run must redo every merge.
    """
    if files_per_merge > 1 and not deduplicate:
        raise ValueError("only deduplicated files can share a merge")
    backlog = find_backlog(warehouse, include_skipped)
    completed_merges: list[MergeResult] = []
    if not backlog:
        return completed_merges

    now = run.clock()
    fixed_clock_run = Run(run.actor, lambda: now)
    with Staging(warehouse.spark) as staging:

        @cache
        def stage_fact_rows(is_first_file: bool) -> DataFrame:
            """Stage the first file separately from the rest, as it may have failed the previous run."""
            files = backlog[:1] if is_first_file else backlog[1:]
            df = fact_rows.build_from_files(inputs, files, fixed_clock_run, deduplicate)
            return staging.stage(df.sortWithinPartitions("batch_id"))

        backlog_df = feed.filter_by_files(
            feed.accepted(inputs.read(FEED_NAME), fixed_clock_run.today), backlog
        )
        nonempty_files = set(feed.list_files(backlog_df.select(FILE_KEY)))
        days = daily_counts.get_file_dates(backlog)
        target_cls = _WorkingCopy if single_write else _WorkingSet
        target = target_cls(warehouse.fact, backlog_df.select(STOCK_KEY), days, staging)
        uncommitted_merges: list[tuple[MergeResult, datetime, dict[date, int]]] = []

        def commit_merges() -> None:
            target.flush()
            for result, started_at, counts in uncommitted_merges:
                if after_merge:
                    after_merge(result)
                files, *change_counts = result
                ledger.append_audit(warehouse.ledger, files, started_at, run.clock())
                daily_counts.upsert_counts(warehouse.daily_counts, counts)
                logger.info(
                    "loaded up to %s: %d inserted, %d updated",
                    files[-1],
                    *change_counts,
                )
                completed_merges.append(result)
            uncommitted_merges.clear()

        for files in _group_backlog(backlog, nonempty_files, files_per_merge):
            started_at = run.clock()
            result = MergeResult(files, 0, 0)
            try:
                if files[0] in nonempty_files:
                    incoming_df = feed.filter_by_files(
                        stage_fact_rows(files[0] == backlog[0]), files
                    )
                    if len(files) > 1:
                        incoming_df = staging.stage(
                            fact_rows.compute_net_changes(incoming_df)
                        )
                    upsert = target.merge(incoming_df)
                    result = MergeResult(files, upsert.inserted, upsert.updated)
            except LoadRefused as error:
                commit_merges()
                raise CatchUpError(files[0], completed_merges, error) from error
            uncommitted_merges.append(
                (result, started_at, target.counts(daily_counts.get_file_dates(files)))
            )
            if not single_write:
                commit_merges()
        commit_merges()
    return completed_merges


def _group_backlog(
    backlog: Sequence[FeedFile], nonempty_files: set[FeedFile], files_per_merge: int
) -> Iterator[Sequence[FeedFile]]:
    """Yield groups of files in load order. Consecutive empty files need no merge and form one group.

    Daily counts are taken after a date's last file, so a merge never spans dates. The first file is
    merged on its own because it may be a replay of a merge that was never recorded in the ledger.
    """
    for has_rows, consecutive_files in groupby(
        backlog, key=lambda file: file in nonempty_files
    ):
        if not has_rows:
            yield tuple(consecutive_files)
            continue
        for _, same_day_files in groupby(
            consecutive_files, lambda file: (file.file_time.date(), file == backlog[0])
        ):
            yield from batched(same_day_files, files_per_merge)


class _WorkingSet:
    """A narrow projection of the fact rows a backlog may affect, plus the table's daily counts.

    Both are computed from the full table once. After that, only rewritten partitions are reloaded,
    which is much cheaper than repeating each merge on a copy.
    """

    def __init__(
        self,
        fact: DatePartitionedTable,
        keys: DataFrame,
        days: Collection[date],
        staging: Staging,
    ):
        self._fact = fact
        self._days = days
        self._staging = staging
        fact_df = fact.read_with_places()
        lookup_df = fact_df.select(*STOCK_KEY, ROW_HASH, *INSERT_ONLY_COLUMNS, *PLACE)
        self._at_start = self._rows = staging.stage(
            lookup_df.filter(build_bloom_filter(keys))
        )
        self._counts = daily_counts.count_rows_per_partition(fact, fact_df, days)
        self._rewritten: set[date] = set()

    def merge(self, incoming_df: DataFrame) -> UpsertPlan:
        upsert = plan_upsert(self._fact, incoming_df, self._staging, known=self._rows)
        upsert.write()
        if upsert.days:
            self._read_again(upsert.days)
        return upsert

    def counts(self, days: Collection[date]) -> dict[date, int]:
        """Return the number of rows in the full fact table last updated on each given day."""
        return {
            day: sum(counts[day] for counts in self._counts.values()) for day in days
        }

    def flush(self) -> None:
        """No-op: each merge is written immediately."""

    def _read_again(self, partitions: set[date]) -> None:
        fact = self._fact
        written_df = self._fact.read_partitions(partitions)
        counts = daily_counts.count_rows_per_partition(fact, written_df, self._days)
        self._counts.update({partition: counts[partition] for partition in partitions})
        self._rewritten |= partitions
        unchanged_df = self._at_start.filter(~fact.belongs_in(self._rewritten))
        rewritten_df = fact.read_with_places(self._rewritten).select(
            unchanged_df.columns
        )
        self._rows = unchanged_df.union(rewritten_df)


class _WorkingCopy:
    """A staged copy of the full fact rows a backlog may affect, which buffers merges until flushed.

    No other rows can change during the run, so they are counted once and excluded from key lookups.
    """

    def __init__(
        self,
        fact: DatePartitionedTable,
        keys: DataFrame,
        days: Collection[date],
        staging: Staging,
    ):
        self._fact = fact
        self._staging = staging
        self._in_backlog = build_bloom_filter(keys)
        fact_df = fact.read()
        self._rows = staging.stage(fact_df.filter(self._in_backlog))
        self._other_rows = daily_counts.count_rows_per_day(
            fact_df.filter(~self._in_backlog), days
        )
        self._changed: set[date] = set()

    def merge(self, incoming_df: DataFrame) -> UpsertPlan:
        upsert = plan_upsert(self._fact, incoming_df, self._staging, known=self._rows)
        if upsert.days:
            is_affected = (
                F.lit(True) if upsert.may_change is None else upsert.may_change
            )
            updated_df = upsert.applied_to(self._rows.filter(is_affected))
            merged_df = self._rows.filter(~is_affected).unionByName(updated_df)
            self._rows = self._fact.stage(merged_df, self._staging)
            self._changed |= upsert.days
        return upsert

    def counts(self, days: Collection[date]) -> dict[date, int]:
        """Return the number of rows in the full fact table last updated on each given day."""
        staged_counts = daily_counts.count_rows_per_day(self._rows, days)
        return {day: staged_counts[day] + self._other_rows[day] for day in days}

    def flush(self) -> None:
        """Rewrite the partitions changed by the buffered merges."""
        if self._changed:
            updated_df = self._rows.filter(self._fact.belongs_in(self._changed))
            self._fact.amend(self._changed, self._in_backlog, lambda _: updated_df)
            self._changed = set()
