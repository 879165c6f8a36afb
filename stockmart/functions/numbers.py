"""Aggregation and validation helpers for quantities and measurements."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over rows matching ``where``, returning 0 if there are no non-null values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )


def all_positive_finite(*columns: str) -> Column:
    """Return true if every column is positive and finite. Spark sorts NaN above infinity."""
    checks = [(F.col(name) > 0) & (F.col(name) < float("inf")) for name in columns]
    return F.coalesce(reduce(and_, checks), F.lit(False))


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` to the range ``[lower, upper]``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def shrink(
    estimate: Column, sample_size: Column, prior: Column, prior_weight: float
) -> Column:
    """Shrink a group estimate towards the prior, more strongly for smaller samples."""
    weighted_mean = (estimate * sample_size + prior * prior_weight) / (
        sample_size + prior_weight
    )
    return F.coalesce(weighted_mean, prior)
