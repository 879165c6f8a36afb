"""The fact table's composite natural key, normalized consistently across sources."""

from pyspark.sql import Column, DataFrame

from stockmart.functions.keys import normalize_code, pad_identifier
from stockmart.schemas import STOCK_KEY


def with_stock_key(
    df: DataFrame,
    center_id: Column,
    sequence_num: Column,
    item_id: Column,
    status: Column,
) -> DataFrame:
    """Prepend the four normalized stock key columns to the DataFrame."""
    key_cols = [
        pad_identifier(center_id),
        sequence_num,
        normalize_code(item_id),
        normalize_code(status),
    ]
    return df.select(
        *[column.alias(name) for name, column in zip(STOCK_KEY, key_cols)], "*"
    )
