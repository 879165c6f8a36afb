"""Parsers for the legacy extract. Malformed input yields null for the caller to handle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockmart.functions.keys import is_blank
from stockmart.functions.times import NO_DATE, time_literal

_COMPACT_DATE = r"\A(?!0000)[0-9]{8}\z"
_INTEGER = r"\A[+-]?[0-9]+\z"


def parse_compact_date(text: Column) -> Column:
    """Parse ``yyyyMMdd`` as a midnight timestamp. Return 0001-01-01 if blank, null if malformed."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(is_blank(text), time_literal(NO_DATE)).when(
        text.rlike(_COMPACT_DATE), iso_date.try_cast("timestamp_ntz")
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Unlike a cast, this rejects whitespace."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def whole_units(quantity: Column) -> Column:
    """Round to the nearest bigint, with ties away from zero. A plain cast would truncate."""
    return F.round(quantity).cast("bigint")
