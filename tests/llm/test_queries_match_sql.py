import duckdb
import pytest

from stockmart.llm import queries, sql
from tests.llm.samples import to_multiset


@pytest.mark.parametrize("name", [name.lower() for name in vars(sql) if name.isupper()])
def test_query_matches_reference_sql(spark, corpus_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(getattr(sql, name.upper()))
    actual_df = getattr(queries, name)(spark, corpus_dir)
    assert actual_df.columns == expected.columns
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())
