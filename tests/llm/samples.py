"""Small test datasets. All texts, addresses and labels are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row data spans words size score length start digest node token rule host path copies "
    "payload id items n_tokens component_id sequence_id"
).split()


def table(spark, rows, schema: str, add_conflicting_columns: bool = True) -> DataFrame:
    """Build a DataFrame, by default adding each conflicting column missing from the schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    ]
    return spark.createDataFrame(arrow_table).select(
        "*", *(extra_columns if add_conflicting_columns else [])
    )


def documents(spark, rows) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ké li mo nü pa ra Si to vu".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def make_edge_case_documents(first_id: int = 1000) -> list[tuple]:
    """Return rows covering nulls, blanks, a very long text, a duplicate row and a duplicate id."""
    texts = [None, "", " \t\n", "x", generate_text(9001, 30_000), "日本語 🙂 ÄÖÜ İ"]
    duplicate_row = (first_id + 10, generate_text(9002, 90))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 10, generate_text(9003, 90)),
        (None, generate_text(9004, 90)),
        (None, None),
    ]


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
