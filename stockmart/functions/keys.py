"""Normalization of business key columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values for a missing string key, and for a missing number or surrogate key.
NOT_APPLICABLE = "Not Applicable"
UNKNOWN = -1


def is_blank(text: Column) -> Column:
    """Return true for null, empty or all-zero strings. Whitespace is not considered blank."""
    return text.isNull() | (F.ltrim(text, F.lit("0")) == "")


def pad_identifier(text: Column, width: int = 4) -> Column:
    """Left-pad with zeros or truncate to ``width`` characters. Only null counts as missing."""
    return F.coalesce(F.lpad(text, width, "0"), F.lit(NOT_APPLICABLE))


def normalize_code(text: Column) -> Column:
    """Replace blank codes with ``NOT_APPLICABLE`` and leave other values unchanged."""
    return F.coalesce(F.when(~is_blank(text), text), F.lit(NOT_APPLICABLE))


def coalesce_unknown(number: Column) -> Column:
    """Replace a null number with the ``UNKNOWN`` sentinel."""
    return F.coalesce(number, F.lit(UNKNOWN))
