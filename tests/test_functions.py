import hashlib
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockmart.functions import keys, numbers, parsing, times
from stockmart.functions.changes import row_hash
from tests.support import at, make_dataframe, records

NA = "Not Applicable"

CASES = [
    (
        keys.pad_identifier,
        "string",
        {"7": "0007", "": "0000", None: NA, "12345": "1234"},
    ),
    (
        keys.normalize_code,
        "string",
        {"000": NA, "": NA, None: NA, "00123": "00123", " ": " "},
    ),
    (
        parsing.parse_compact_date,
        "string",
        {
            "20230918": at("2023-09-18"),
            "20240229": at("2024-02-29"),
            **dict.fromkeys(["00000000", "0", "", None, "00010101"], datetime.min),
            **dict.fromkeys(
                ["20230230", " 20230101 ", "2023011", "00000101", "20230101\n"]
            ),
        },
    ),
    (
        parsing.parse_integer,
        "string",
        {
            "007": 7,
            "+7": 7,
            "-9223372036854775808": -(2**63),
            **dict.fromkeys(
                ["", None, "12.0", " 1", "1\n", "9223372036854775808", "١", "-"]
            ),
        },
    ),
    (
        parsing.whole_units,
        "decimal(17,3)",
        {Decimal("2.5"): 3, Decimal("-2.5"): -3, Decimal("2.499"): 2, None: None},
    ),
    (parsing.whole_units, "string", {"2.5": 3, "007": 7}),
    (
        times.time_text,
        "timestamp_ntz",
        {
            datetime.min: "0001-01-01 00:00:00.000000",
            at("2024-03-10 02:30:00.12"): "2024-03-10 02:30:00.120000",
            None: None,
        },
    ),
    (
        times.second_of_day,
        "timestamp_ntz",
        {
            datetime.min: 0,
            at("1969-12-31 13:02:03.999"): 46923,
            at("2024-03-10 02:30"): 9000,
        },
    ),
    (
        times.parse_twelve_hour,
        "string",
        {
            "12:00:00 AM": 0,
            "12:00:00 PM": 43200,
            "01:02:03 PM": 46923,
            **dict.fromkeys(
                ["1:02:03 PM", "13:00:00 PM", "00:00:00 AM", "01:02:03 pm", ""]
            ),
        },
    ),
    (
        times.known_time,
        "timestamp_ntz",
        {at("0001-01-01 05:00"): None, None: None, at("0001-01-02"): at("0001-01-02")},
    ),
]


@pytest.mark.parametrize(
    "function, kind, expected", CASES, ids=[c[0].__name__ for c in CASES]
)
def test_column_function_returns_expected_values(spark, function, kind, expected):
    input_df = make_dataframe(spark, f"value {kind}", [(value,) for value in expected])
    rows = records(input_df.withColumn("result", function(F.col("value"))))
    assert {row["value"]: row["result"] for row in rows} == expected


def test_durations_ignore_daylight_saving(spark):
    start, end = map(
        times.time_literal, [at("2024-03-10 01:30"), at("2024-03-10 03:30:00.000001")]
    )
    assert (
        spark.range(1).select(times.micros_between(start, end)).first()[0]
        == 7_200_000_001
    )


def test_only_positive_finite_sizes_are_valid(spark):
    sizes = [(1.5,), (0.0,), (-1.0,), (None,), (float("nan"),), (float("inf"),)]
    result_df = make_dataframe(spark, "size double", sizes).select(
        numbers.all_positive_finite("size")
    )
    assert [row[0] for row in result_df.collect()] == [True] + [False] * 5


def test_row_hash_uses_string_representation_of_each_type(spark):
    schema = "a bigint, b string, c double, d double, e double, f timestamp_ntz, g timestamp_ntz"
    values = (1, None, 0.0, 5e-4, 1e7, at("2024-03-10 02:02:03.12"), datetime.min)
    df = make_dataframe(spark, schema, [values])
    hash_input = "1~|*0.05.0E-41.0E72024-03-10 02:02:03.120001-01-01 00:00:00"
    assert (
        df.select(row_hash(df.columns)).first()[0]
        == hashlib.sha256(hash_input.encode()).digest()
    )


@pytest.mark.parametrize("separator, distinct_hashes", [("", 1), ("|", 2)])
def test_separator_prevents_hash_collisions_from_adjacent_columns(
    spark, separator, distinct_hashes
):
    df = make_dataframe(spark, "a bigint, b bigint", [(1, 23), (12, 3)])
    assert (
        df.select(row_hash(["a", "b"], separator)).distinct().count() == distinct_hashes
    )
