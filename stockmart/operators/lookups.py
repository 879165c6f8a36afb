"""Surrogate key lookups against SCD Type 2, date and time-of-day dimensions."""

from collections.abc import Mapping
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockmart.functions.times import microsecond, second_of_day
from stockmart.operators.runs import collapse_runs
from stockmart.operators.skew import (
    SHARE,
    SaltedPartitioner,
    get_broadcast_threshold,
    build_skew_join_condition,
)
from stockmart.sources.shared import checkpoint

# More slices mean fewer comparisons per row, but more replication of long-lived versions.
_MAX_SLICES = 1023
_SLICES = f"least(count(*) DIV 16, floor(4 * sqrt(count(*))), {_MAX_SLICES})"
# Cap the broadcast of slice boundaries. Remaining ids are joined unsliced, with the same result.
MAX_SLICED_IDS = 100_000
MAX_CUTS = 4_000_000
_CUTS_WORTH_A_SHUFFLE = 32
# In-memory size of a version, excluding its id string.
_BYTES_PER_VERSION = 40
_STATE = ["surrogate_key", "valid_versions"]


def is_usable_version() -> Column:
    """Return a predicate for versions with a non-null id and a non-empty validity interval."""
    return F.expr("natural_id IS NOT NULL AND coalesce(valid_from <= valid_to, false)")


class _JoinPlan(NamedTuple):
    broadcast: bool
    grids: DataFrame | None
    most_cuts: int
    shares: SaltedPartitioner | None = None


class VersionedDimension:
    """An SCD2 dimension with ``natural_id``, ``surrogate_key``, ``valid_from`` and ``valid_to``.

    Both validity bounds are inclusive, and a version with a null bound never matches. Versions of
    the same id may overlap or leave gaps.

    The first lookup estimates the table size and broadcasts it only if it fits the session's
    threshold. Ids with many versions are split into time slices that become part of the join key,
    which spreads their rows across tasks and compares each row with only a few versions.
    """

    def __init__(self, versions: DataFrame, plan: _JoinPlan | None = None):
        self.versions = versions
        self._inherited_plan = plan

    def lookup(
        self, df: DataFrame, id_col: str, time_col: str, **fields: str
    ) -> DataFrame:
        """Add ``fields`` from the versions valid at ``time_col``, aliased to their keyword names.

        This is a left join: it returns one row per matching version, with nulls if none match.
        """
        joined = self._join(df, id_col, time_col, self._pieces(**fields))
        return joined.selectExpr(*df.columns, *fields)

    def for_shares(self, shares: SaltedPartitioner) -> "VersionedDimension":
        """Return this dimension configured to join rows already partitioned by ``shares``.

        Time slicing is kept only for very long histories, at the cost of another shuffle.
        """
        if self._plan.most_cuts > _CUTS_WORTH_A_SHUFFLE:
            return self
        return VersionedDimension(
            self.versions, self._plan._replace(grids=None, shares=shares)
        )

    def flattened(self) -> "VersionedDimension":
        """Return the history as non-overlapping intervals, so that lookups cannot fan out.

        Each interval has the maximum ``surrogate_key`` of the versions valid in it, and their
        count as ``valid_versions``.
        """
        boundaries = F.array("valid_from", F.col("valid_to") + microsecond())
        change_points = self.versions.filter(is_usable_version()).select(
            "natural_id", F.explode(boundaries).alias("turn")
        )
        segments = self._pieces(surrogate_key="surrogate_key", valid_versions="1")
        if self._plan.grids is None:
            # No id has a long history, so all steps can reuse one shuffle by id.
            states = self._states_at(change_points.repartition("natural_id"), segments)
            next_change = F.lead("turn").over(
                Window.partitionBy("natural_id").orderBy("turn")
            )
            intervals = states.withColumn("next_turn", next_change)
        else:
            # Pre-aggregate versions spanning a whole slice to one row, however many are open-ended.
            segments = _combine_partial_matches(
                segments, "_id", "_slice", "_from", "_to"
            )
            runs = collapse_runs(
                self._states_at(change_points, segments), ["natural_id"], "turn", _STATE
            )
            intervals = runs.selectExpr(
                "natural_id", "state.*", "start turn", "next.start next_turn"
            )
        flat_versions = intervals.filter("valid_versions > 0").select(
            "natural_id",
            *_STATE,
            F.col("turn").alias("valid_from"),
            (F.col("next_turn") - microsecond()).alias("valid_to"),
        )
        return VersionedDimension(flat_versions, self._plan)

    def _states_at(self, change_points: DataFrame, segments: DataFrame) -> DataFrame:
        matches = self._join(change_points.distinct(), "natural_id", "turn", segments)
        return _combine_partial_matches(matches, "natural_id", "turn")

    def _pieces(self, **fields: str) -> DataFrame:
        """Return the usable versions, split into one segment per time slice if needed.

        A segment is unbounded on any side where its version continues into another slice.
        """
        segments = self.versions.filter(is_usable_version()).selectExpr(
            "natural_id AS _id",
            "valid_from AS _from",
            "valid_to AS _to",
            *[f"{field} AS {name}" for name, field in fields.items()],
        )
        if self._plan.grids is None:
            return segments
        return (
            self._with_grid(segments, "_id")
            .transform(self._with_slice, "_from", "_first")
            .transform(self._with_slice, "_to", "_last")
            .withColumn("_slice", F.explode(F.sequence("_first", "_last")))
            .selectExpr(
                "_id",
                "_slice",
                f"if(_slice = _first, _from, TIMESTAMP_NTZ '{datetime.min}') AS _from",
                f"if(_slice = _last, _to, TIMESTAMP_NTZ '{datetime.max}') AS _to",
                *fields,
            )
        )

    def _join(
        self, df: DataFrame, id_col: str, time_col: str, segments: DataFrame
    ) -> DataFrame:
        condition = f"{id_col} = _id AND {time_col} BETWEEN _from AND _to"
        if self._plan.grids is not None:
            df = self._with_slice(self._with_grid(df, id_col), time_col, "_row_slice")
            condition += " AND _row_slice = _slice"
        if self._plan.broadcast:
            segments = F.broadcast(segments)
        elif self._plan.shares is not None:
            segments = self._plan.shares.repeat(segments, "_id", "_piece_share")
            condition += f" AND {SHARE} = _piece_share"
        else:
            condition = (
                f"{build_skew_join_condition([id_col], ['_id'])} AND {condition}"
            )
        return df.join(segments, F.expr(condition), "left")

    @cached_property
    def _plan(self) -> _JoinPlan:
        return self._inherited_plan or self._measure()

    def _measure(self) -> _JoinPlan:
        id_stats = (
            self.versions.filter(is_usable_version())
            .groupBy(F.col("natural_id").alias("_sliced_id"))
            .agg(
                F.expr(f"{_SLICES} AS _slices"),
                F.expr(
                    f"sum(octet_length(natural_id) + {_BYTES_PER_VERSION}) AS _bytes"
                ),
            )
        )
        # An upper bound: a version may span every slice, and flattening may double the row count.
        estimated_bytes, max_slices = id_stats.selectExpr(
            "coalesce(sum(_bytes * (_slices + 2)), 0)", "coalesce(max(_slices), 0)"
        ).first()
        ranked_ids = id_stats.filter("_slices > 1").orderBy(
            F.desc("_slices"), "_sliced_id"
        )
        sliced_ids = ranked_ids.limit(
            min(MAX_SLICED_IDS, MAX_CUTS // max(max_slices, 1))
        )
        return _JoinPlan(
            broadcast=estimated_bytes
            <= get_broadcast_threshold(self.versions.sparkSession),
            grids=self._grids(sliced_ids) if max_slices > 1 else None,
            most_cuts=max_slices,
        )

    def _grids(self, sliced_ids: DataFrame) -> DataFrame:
        """Compute each id's slice boundaries (``_cuts``) as quantiles of ``valid_from``.

        Quantiles are robust to outliers. They are approximate, so the result is checkpointed to
        ensure that both sides of a join see the same boundaries.
        """
        percentiles = ", ".join(f"{step / _MAX_SLICES}d" for step in range(_MAX_SLICES))
        boundaries = f"transform(sequence(1, _slices - 1), n -> fine[int(n * {_MAX_SLICES} / _slices)])"
        return checkpoint(
            self.versions.filter(is_usable_version())
            .join(F.broadcast(sliced_ids), F.expr("natural_id = _sliced_id"))
            .groupBy("_sliced_id", "_slices")
            .agg(F.expr(f"percentile_approx(valid_from, array({percentiles})) AS fine"))
            .selectExpr("_sliced_id", f"array_distinct({boundaries}) AS _cuts")
        )

    def _with_slice(self, df: DataFrame, time_col: str, name: str) -> DataFrame:
        """Add the slice index (count of boundaries <= ``time_col``) by unrolled binary search."""
        df = df.selectExpr("*", f"0 AS {name}")
        for power in reversed(range(self._plan.most_cuts.bit_length())):
            boundary_reached = f"get(_cuts, {name} + {2**power - 1}) <= {time_col}"
            df = df.withColumn(
                name, F.expr(f"{name} + if({boundary_reached}, {2**power}, 0)")
            )
        return df

    def _with_grid(self, df: DataFrame, id_col: str) -> DataFrame:
        boundaries = F.broadcast(self._plan.grids)
        return df.join(boundaries, F.expr(f"{id_col} = _sliced_id"), "left")


def _combine_partial_matches(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.max("surrogate_key").alias("surrogate_key"),
        F.sum("valid_versions").alias("valid_versions"),
    )


def lookup_dates(
    df: DataFrame, date_dim: DataFrame, roles: Mapping[str, str]
) -> DataFrame:
    """Add date keys from ``date_dim``, which has ``day`` and ``surrogate_key`` columns.

    ``roles`` maps each output column to its source timestamp column.
    """
    days = {name: F.col(time_col).cast("date") for name, time_col in roles.items()}
    return _lookup_roles(df, date_dim, "day", days)


def lookup_times(
    df: DataFrame, time_dim: DataFrame, roles: Mapping[str, str]
) -> DataFrame:
    """Add time-of-day keys from ``time_dim``, which has ``second`` and ``surrogate_key`` columns.

    ``roles`` maps each output column to its source timestamp column.
    """
    seconds = {name: second_of_day(F.col(time_col)) for name, time_col in roles.items()}
    return _lookup_roles(df, time_dim, "second", seconds)


def _lookup_roles(
    df: DataFrame, dimension: DataFrame, grain: str, roles: Mapping[str, Column]
) -> DataFrame:
    # Deduplicate to one row per day or second of day to bound the size of the broadcast,
    # which is reused by all roles.
    lookup = F.broadcast(dimension.groupBy(grain).agg(F.max("surrogate_key")))
    for name, join_key in roles.items():
        df = df.join(
            lookup.toDF(f"_{name}", name), join_key == F.col(f"_{name}"), "left"
        )
    return df.drop(*[f"_{name}" for name in roles])
