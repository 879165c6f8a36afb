"""Plan and apply upserts to the fact table."""

from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockmart.errors import LoadRefused
from stockmart.operators import merge
from stockmart.operators.key_filter import build_bloom_filter
from stockmart.operators.merge import (
    ACTION,
    CONFLICT,
    INSERT,
    UNCHANGED,
    UPDATE,
    MergeSpec,
)
from stockmart.plans.fact_rows import MERGE_WHEN_CHANGED
from stockmart.sources.shared import Staging
from stockmart.sources.tables import PLACE, DatePartitionedTable


@dataclass(frozen=True)
class UpsertPlan:
    """An upsert that has been computed and validated, but not yet written."""

    table: DatePartitionedTable
    spec: MergeSpec
    incoming: DataFrame
    matches: DataFrame
    may_change: Column | None
    days: set[date]
    inserted: int
    updated: int

    def changed_rows(self) -> DataFrame:
        """Return the inserted and updated rows as they will be stored, with their ``action``."""
        inserts = merge.merge_inserts(self.incoming, self.matches, self.spec)
        updates = merge.merge_updates(self.incoming, self.matches, self.spec)
        return (
            inserts.withColumn(ACTION, F.lit(INSERT))
            .unionByName(updates.withColumn(ACTION, F.lit(UPDATE)))
            .select(*self.table.schema.names, ACTION)
        )

    def applied_to(self, stored: DataFrame) -> DataFrame:
        """Return the result of merging the incoming rows into ``stored``.

        ``stored`` may have a subset of the table's columns, but must include every row to update.
        """
        incoming = self.incoming.select(stored.columns)
        return merge.scd1_merge(stored, incoming, self.matches, self.spec)

    def write(self) -> None:
        """Rewrite only the date partitions that have inserts or updates."""
        if not self.days:
            return
        if self.may_change is None:
            self.table.rewrite(self.applied_to(self.table.read_partitions(self.days)))
        elif not self._try_write_by_place():
            self.table.amend(self.days, self.may_change, self.applied_to)

    def _try_write_by_place(self) -> bool:
        """Try to replace rows at the locations recorded by the match, avoiding a second search."""
        if not _get_location_columns(self.matches):
            return False
        incoming = self.incoming.select(self.table.schema.names)
        upserts = merge.build_upsert_rows(incoming, self.matches, self.spec)
        overwritten = self.matches.filter(F.col(ACTION) == UPDATE)
        return self.table.try_substitute(self.days, overwritten, upserts)


def _get_location_columns(df: DataFrame) -> list[str]:
    return [name for name in PLACE if name in df.columns]


def plan_upsert(
    table: DatePartitionedTable,
    incoming: DataFrame,
    staging: Staging,
    spec: MergeSpec = MERGE_WHEN_CHANGED,
    known: DataFrame | None = None,
) -> UpsertPlan:
    """Plan an upsert by matching staged fact rows against the table in one column-pruned scan.

    A stock key can be in any date partition, so all partitions are scanned, but only rows that pass
    a Bloom filter on the incoming keys are shuffled. Pass ``known`` to skip the scan; it must
    contain every stored row for these keys. Raises ``LoadRefused`` if a stored row would be
    updated and its key has duplicates in ``incoming``.
    """
    incoming = incoming.drop("source_filedate")
    # Filtering a table that is small enough to broadcast costs more than shuffling all of it.
    key_filter = (
        None if table.is_small() else build_bloom_filter(incoming.select(*spec.keys))
    )
    stored = table.read_with_places() if known is None else known
    if key_filter is not None:
        stored = stored.filter(key_filter)
    elif not table.partitions():
        # limit(0) tells the optimizer the table is empty, so the incoming keys are not shuffled.
        stored = stored.limit(0)
    matches = staging.stage(
        merge.match_stored(stored, incoming, spec, _get_location_columns(stored))
    )

    partition_date = table.partition_value()
    inserts = merge.merge_inserts(incoming, matches, spec).select(
        partition_date, F.lit(INSERT)
    )
    changes = (
        matches.filter(F.col(ACTION) != UNCHANGED)
        .select(partition_date, ACTION)
        .union(inserts)
    )
    changed_days, counts = set(), Counter()
    for changed_day, action, count in (
        changes.groupBy(*changes.columns).count().collect()
    ):
        changed_days.add(changed_day)
        counts[action] += count

    if counts[CONFLICT]:
        raise LoadRefused(
            f"{counts[CONFLICT]} stored rows would be overwritten by several new rows"
        )
    return UpsertPlan(
        table,
        spec,
        incoming,
        matches,
        key_filter,
        changed_days,
        counts[INSERT],
        counts[UPDATE],
    )
