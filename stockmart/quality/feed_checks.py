"""Data quality checks that depend only on the feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockmart.functions.keys import normalize_code, pad_identifier
from stockmart.functions.numbers import total
from stockmart.functions.times import MICROS_PER_HOUR, micros_between
from stockmart.operators.skew import add_group_aggregates
from stockmart.schemas import CENTER, FEED_PAYLOAD, FILE_KEY, STOCK_KEY

# Upper bound of each lateness band, in hours.
LATENESS_BANDS = {"hour": 1, "day": 24, "week": 168}


def find_duplicate_keys(accepted_df: DataFrame) -> DataFrame:
    """Find duplicate stock keys within each file. ``payloads == 1`` means identical payloads."""
    return (
        accepted_df.groupBy(*FILE_KEY, *STOCK_KEY, *FEED_PAYLOAD)
        .count()
        .groupBy(*FILE_KEY, *STOCK_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("payloads"),
            F.min("qty").alias("min_qty"),
            F.max("qty").alias("max_qty"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_key_variants(feed_df: DataFrame) -> DataFrame:
    """Find raw key values that change or collide with other variants when normalized."""
    raw_value = F.col("raw_value")
    clean_value = F.when(
        F.col("field") == "dc_identifier", pad_identifier(raw_value)
    ).otherwise(normalize_code(raw_value))
    counts_df = (
        feed_df.unpivot([], ["dc_identifier", "sku", "status"], "field", "raw_value")
        .groupBy("field", "raw_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("clean_value", clean_value)
    )
    return (
        add_group_aggregates(
            counts_df, ["field", "clean_value"], [F.count("*").alias("spellings")]
        )
        .filter((F.col("spellings") > 1) | ~raw_value.eqNullSafe(F.col("clean_value")))
        .select("field", "raw_value", "clean_value", "spellings", "row_count")
    )


def profile_columns(df: DataFrame, group_by: Column) -> DataFrame:
    """Compute null counts, exact distinct counts and string lengths per column and group.

    All columns are profiled in a single scan. Values keep their data types instead of being cast to
    strings, and identical values are pre-aggregated before the shuffle.
    """
    dtypes = [dtype for _, dtype in df.dtypes]
    value_columns = {
        dtype: f"value_{i}" for i, dtype in enumerate(sorted({"string", *dtypes}))
    }

    def build_value_struct(position: int) -> Column:
        name, source_dtype = df.dtypes[position]
        value_exprs = [
            f"CAST({name if dtype == source_dtype else 'NULL'} AS {dtype}) AS {column}"
            for dtype, column in value_columns.items()
        ]
        return F.expr(f"struct({position} AS position, {', '.join(value_exprs)})")

    long_df = df.select(
        group_by, F.inline(F.array(*map(build_value_struct, range(len(dtypes)))))
    )
    group_column = long_df.columns[0]
    is_null = F.expr(
        " AND ".join(f"{column} IS NULL" for column in value_columns.values())
    )
    is_string = F.get(F.lit(dtypes), "position") == "string"
    string_value = F.col(value_columns["string"])
    return (
        long_df.groupBy(*long_df.columns)
        .count()
        .groupBy(group_column, "position")
        .agg(
            F.get(F.lit(df.columns), "position").alias("column_name"),
            total("count").alias("row_count"),
            total("count", where=is_null).alias("null_rows"),
            F.count_if(~is_null).alias("distinct_values"),
            F.when(is_string, total("count", where=string_value == "")).alias(
                "empty_rows"
            ),
            F.max(F.length(string_value)).cast("bigint").alias("max_length"),
        )
        .drop("position")
    )


def summarize_lateness(accepted_df: DataFrame) -> DataFrame:
    """Count updates per centre and lateness band, based on each update's first delivery."""
    delay = micros_between(F.col("updatetime"), F.min("source_filedate")).alias("delay")
    band = F.when(F.col("delay") < 0, "future")
    for band_name, max_hours in LATENESS_BANDS.items():
        band = band.when(F.col("delay") <= max_hours * MICROS_PER_HOUR, band_name)
    return (
        accepted_df.groupBy(*STOCK_KEY, "updatetime")
        .agg(delay)
        .groupBy(CENTER, band.otherwise("older").alias("band"))
        .agg(F.count("*").alias("updates"))
        .withColumn(
            "share",
            F.col("updates") / F.sum("updates").over(Window.partitionBy(CENTER)),
        )
    )
