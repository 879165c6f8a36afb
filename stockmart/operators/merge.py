"""SCD Type 1 merge: new keys are inserted, changed rows are overwritten and nothing is deleted."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockmart.operators.skew import get_salt_columns, skew_join

ACTION = "action"
INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
CONFLICT = "conflict"

# Flag set by ``collapse_versions`` to force an update regardless of the stored value.
_FORCED = "_forced"


def differs(stored: Column, new: Column) -> Column:
    return stored != new


def is_newer(stored: Column, new: Column) -> Column:
    return stored.isNull() | (stored < new)


@dataclass(frozen=True)
class MergeSpec:
    """Merge configuration. Rows are matched on ``keys`` and updated when ``overwrites`` is true
    for the stored and incoming ``watched`` values. Updates preserve the ``kept`` columns.
    """

    keys: Sequence[str]
    kept: Sequence[str]
    watched: str
    overwrites: Callable[[Column, Column], Column] = differs


def match_stored(
    stored: DataFrame,
    incoming: DataFrame,
    spec: MergeSpec,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the key, watched and kept columns of each matched stored row, plus its merge action.

    The action is 'unchanged', 'update', or 'conflict' if the row would be updated but its key has
    duplicates in ``incoming``. This is the only merge step that scans the whole stored table. It
    reads only these columns and ``extra_cols``, which are passed through. Incoming rows are
    aggregated by key first, so duplicates cannot fan out the join.
    """
    force_update = F.col(_FORCED) if _FORCED in incoming.columns else F.lit(False)
    incoming_stats = incoming.groupBy(*spec.keys).agg(
        *_build_count_min_max(spec.watched, "new"),
        F.bool_or(force_update).alias(_FORCED),
    )
    stored_value = F.col(spec.watched)
    should_update = (
        F.col(_FORCED)
        | spec.overwrites(stored_value, F.col("new_min"))
        | spec.overwrites(stored_value, F.col("new_max"))
    )
    change_action = F.when(F.col("new_rows") == 1, UPDATE).otherwise(CONFLICT)
    columns = [*spec.keys, spec.watched, *spec.kept, *extra_cols]
    return skew_join(stored.select(columns), incoming_stats, spec.keys, "inner").select(
        *columns,
        F.when(should_update, change_action).otherwise(UNCHANGED).alias(ACTION),
    )


def merge_inserts(
    incoming: DataFrame, matches: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Return the incoming rows with no matching stored key, including duplicates."""
    stored_keys = matches.select(*spec.keys).distinct()
    return skew_join(incoming.drop(_FORCED), stored_keys, spec.keys, "left_anti")


def merge_updates(
    incoming: DataFrame, matches: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Return the updated rows with their new values. Incoming nulls overwrite stored values."""
    overwritten = matches.filter(F.col(ACTION) == UPDATE).select(*spec.keys, *spec.kept)
    return skew_join(
        overwritten, incoming.drop(_FORCED, *spec.kept), spec.keys, "inner"
    )


def scd1_merge(
    stored: DataFrame, incoming: DataFrame, matches: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Return the result of merging ``incoming`` into ``stored``. ``matches`` must be conflict-free.

    ``stored`` may be a subset of the matched table, provided it includes every row to update.
    """
    join_keys = [*spec.keys, spec.watched]
    overwritten = matches.filter(F.col(ACTION) == UPDATE).select(join_keys).distinct()
    unchanged = skew_join(stored, overwritten, join_keys, "left_anti")
    return unchanged.unionByName(build_upsert_rows(incoming, matches, spec))


def build_upsert_rows(
    incoming: DataFrame, matches: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Return the rows of ``merge_updates`` and ``merge_inserts``, shuffling ``incoming`` once."""
    is_update = F.col(ACTION) == UPDATE
    is_insert = F.col(ACTION).isNull()
    aliases = {name: f"_kept_{name}" for name in spec.kept}
    updated = (
        matches.filter(is_update)
        .select(*spec.keys, ACTION, *aliases)
        .withColumnsRenamed(aliases)
    )
    not_updated = matches.filter(~is_update).select(*spec.keys, ACTION).distinct()
    targets = updated.unionByName(not_updated, allowMissingColumns=True)
    return (
        skew_join(incoming, targets, spec.keys, "left")
        .filter(is_insert | is_update)
        .withColumns(
            {
                name: F.when(is_insert, F.col(name)).otherwise(F.col(aliases[name]))
                for name in aliases
            }
        )
        .drop(_FORCED, ACTION, *aliases.values())
    )


def collapse_versions(
    versions: DataFrame, order: Sequence[str], spec: MergeSpec
) -> DataFrame:
    """Collapse each key's versions into one row equivalent to merging them sequentially.

    The ``kept`` columns come from the first version, and all others from the last version that
    changed the hash. If the hash changed between versions, the row forces an update even when the
    stored hash matches, as sequential merges would. A key must have at most one version per value
    of ``order``.
    """
    # Add the hash as a column so both windows share a shuffle; an inline expression would need two.
    hashed = versions.withColumn("_key_hash", F.xxhash64(*spec.keys))
    key_window = Window.partitionBy(
        "_key_hash", *spec.keys, *get_salt_columns(versions)
    ).orderBy(*order)
    changes = hashed.withColumn(
        "_previous", F.lag(spec.watched).over(key_window)
    ).filter(~F.col(spec.watched).eqNullSafe(F.col("_previous")))
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        changes.withColumns(
            {
                **{name: F.first(name).over(running_window) for name in spec.kept},
                _FORCED: F.col("_previous").isNotNull(),
                "_is_last": F.lead(spec.watched).over(key_window).isNull(),
            }
        )
        .filter("_is_last")
        .drop("_key_hash", "_previous", "_is_last")
    )


def classify_changes(
    stored: DataFrame, incoming: DataFrame, group_cols: Sequence[str], spec: MergeSpec
) -> DataFrame:
    """Return each incoming key's hash-based merge action, independently per ``group_cols``."""
    incoming_stats = incoming.groupBy(*group_cols, *spec.keys).agg(
        *_build_count_min_max(spec.watched, "new")
    )
    stored_stats = stored.groupBy(*spec.keys).agg(
        *_build_count_min_max(spec.watched, "stored")
    )
    all_equal = F.least("new_min", "stored_min") == F.greatest("new_max", "stored_max")
    action = (
        F.when(F.col("stored_rows").isNull(), INSERT)
        .when(all_equal, UNCHANGED)
        .when(F.col("new_rows") == 1, UPDATE)
        .otherwise(CONFLICT)
    )
    return incoming_stats.join(stored_stats, list(spec.keys), "left").select(
        *group_cols,
        *spec.keys,
        "new_rows",
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        action.alias(ACTION),
    )


def _build_count_min_max(column: str, prefix: str) -> list[Column]:
    return [
        F.count("*").alias(f"{prefix}_rows"),
        F.min(column).alias(f"{prefix}_min"),
        F.max(column).alias(f"{prefix}_max"),
    ]
