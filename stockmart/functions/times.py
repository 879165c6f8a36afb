"""Arithmetic and text forms of times without a zone.

``date_format``, ``date_trunc`` and ``timestampdiff`` pass such times through the session's zone,
which shifts those that fall into a daylight-saving gap. The forms here do not.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands for "no date" in rows that came from the legacy extract.
NO_DATE = date(1, 1, 1)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND

_TWELVE_HOUR_TIME = r"\A(0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M\z"


def time_literal(value: date | datetime) -> Column:
    """A zoneless literal. ``F.lit`` would attach a zone and move early years by days."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def date_literal(value: date) -> Column:
    """A date literal that is also right for year 1."""
    return F.expr(f"DATE '{value.isoformat()}'")


def microsecond() -> Column:
    """The smallest step between two times."""
    return F.expr("INTERVAL 1 MICROSECOND")


def known_time(time: Column) -> Column:
    """The time, or null where it only marks an absent date."""
    return F.when(time.cast("date") != date_literal(NO_DATE), time)


def time_text(time: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS``, for clients whose time types cannot hold year 1."""
    text = time.cast("string")
    return F.rpad(text, 26, F.when(text.contains("."), "0").otherwise(".000000"))


def elapsed_seconds(time: Column) -> Column:
    """Whole seconds since the start of year 1."""
    return (time - time_literal(NO_DATE)).cast("bigint")


def time_slot(time: Column, seconds: int) -> Column:
    """Number of the slot of the given length that holds the time."""
    return F.floor(elapsed_seconds(time) / seconds)


def second_of_day(time: Column) -> Column:
    """0 to 86,399; the fraction is dropped."""
    return elapsed_seconds(time) % SECONDS_PER_DAY


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end``, negative if the end is earlier."""
    return ((end - start).cast("decimal(19,6)") * MICROS_PER_SECOND).cast("bigint")


def parse_twelve_hour(text: Column) -> Column:
    """Second of the day for text exactly like ``01:02:03 PM``, otherwise null."""
    hour, minute, second = (
        text.substr(start, 2).try_cast("bigint") for start in (1, 4, 7)
    )
    hour_of_day = hour % 12 + F.when(text.endswith("PM"), 12).otherwise(0)
    return F.when(
        text.rlike(_TWELVE_HOUR_TIME),
        hour_of_day * SECONDS_PER_HOUR + minute * 60 + second,
    )
