"""Row-level change detection."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for null values in the hash input.
NULL_TOKEN = "~|*"


def row_hash(columns: Sequence[str], separator: str = "") -> Column:
    """Return the 32-byte SHA-256 hash of the columns concatenated as strings.

    Stored hashes use no separator, so adjacent values such as (1, 23) and (12, 3) collide.
    Pass a separator for new tables that do not need to match existing hashes.
    """
    string_values = F.array([_cast_to_string(name) for name in columns])
    return F.unhex(F.sha2(F.array_join(string_values, separator, NULL_TOKEN), 256))


def _cast_to_string(name: str) -> Column:
    # Before Java 19, some doubles in scientific notation are formatted with redundant digits.
    # Jackson, which ships with Spark, produces the shortest round-trip form in the same notation.
    cast_expr = f"CAST({name} AS string)"
    formatter = "'com.fasterxml.jackson.core.io.NumberOutput', 'toString'"
    return F.expr(
        f"if(typeof({name}) = 'double' AND contains({cast_expr}, 'E'), "
        f"reflect({formatter}, CAST({cast_expr} AS double), true), {cast_expr})"
    )


def changed_columns(old: str, new: str, fields: Sequence[str]) -> Column:
    """Compare two structs null-safely and return the comma-separated names of changed fields."""
    diffs = [
        f"CASE WHEN NOT {old}.{name} <=> {new}.{name} THEN '{name}' END"
        for name in fields
    ]
    return F.concat_ws(",", *map(F.expr, diffs))
