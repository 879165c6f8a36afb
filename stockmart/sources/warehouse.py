"""The database that the jobs write to."""

import hashlib
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockmart import schemas
from stockmart.sources import files
from stockmart.sources.shared import new_scratch_path
from stockmart.sources.tables import (
    DatePartitionedTable,
    UnpartitionedTable,
    Table,
    to_sql_literal,
)

FACT_VIEW = "v_fact_stock"
FACT_RANGE = "fact_stock_between"

AnyTable = TypeVar("AnyTable", bound=Table)


class Warehouse:
    """The fact table, its control tables and derived tables, each in a directory under ``root``.

    If ``database`` is omitted, the name is derived from the root path so that two warehouses never
    share catalog entries.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        digest = hashlib.sha256(self.root.encode()).hexdigest()
        self.database = database or f"stockmart_{digest[:16]}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {to_sql_literal(self.root)}"
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(
        self, table_class: type[AnyTable], name: str, schema: StructType, **options
    ) -> AnyTable:
        """Return a table in this warehouse, creating it on first use."""
        return table_class(
            self.spark,
            f"{self.database}.{name}",
            f"{self.root}/{name}",
            schema,
            **options,
        )

    @cached_property
    def fact(self) -> DatePartitionedTable:
        return self.table(
            DatePartitionedTable,
            schemas.FACT_NAME,
            schemas.FACT,
            dated_by="source_created_date",
            varied=schemas.HIGH_CARDINALITY_COLUMNS,
        )

    @cached_property
    def ledger(self) -> UnpartitionedTable:
        return self.table(UnpartitionedTable, "process_tracker", schemas.LEDGER)

    @cached_property
    def dependencies(self) -> UnpartitionedTable:
        return self.table(
            UnpartitionedTable, "process_dependencies", schemas.DEPENDENCIES
        )

    @cached_property
    def daily_counts(self) -> DatePartitionedTable:
        return self.table(
            DatePartitionedTable,
            "daily_tracker",
            schemas.DAILY_COUNTS,
            dated_by="count_day",
            period="month",
        )

    def save(self, name: str, df: DataFrame, dated_by: str | None = None) -> DataFrame:
        """Save ``df`` as a new table, partitioned by day if ``dated_by`` is set, and read it back."""
        if files.exists(self.spark, f"{self.root}/{name}"):
            raise ValueError(f"{self.root} already has a table {name}")
        schema = df.schema.toNullable()
        if dated_by:
            table = self.table(DatePartitionedTable, name, schema, dated_by=dated_by)
            table.rewrite(df)
        else:
            table = self.table(UnpartitionedTable, name, schema)
            table.append(df)
        return table.read()

    def publish_view(self) -> str:
        """Create or replace the consumer view of the fact table and return its name.

        The view excludes the change hash and the partition column. It is not materialized.
        """
        view = f"{self.database}.{FACT_VIEW}"
        columns = ", ".join(schemas.PUBLISHED_FACT.names)
        source_view = self.fact.live_view()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {source_view}"
        )
        return view

    def publish_range_function(self) -> str:
        """Create or replace a table function that filters facts by created date, and return its name.

        Unlike a filter on the consumer view, it prunes partitions. One of its two bounds may be null.
        Spark resolves it only by its unqualified name, so the warehouse database must be current.
        """
        missing_bounds_error = "raise_error('a first or a last day is needed')"
        self.spark.sql(f"""
            CREATE OR REPLACE FUNCTION {self.database}.{FACT_RANGE}(first_day date, last_day date)
            RETURNS TABLE RETURN
            SELECT {", ".join(schemas.PUBLISHED_FACT.names)} FROM {self.fact.live_view()}
            WHERE {self.fact.partition} <= coalesce(last_day, DATE '9999-12-31')
                AND {self.fact.partition} >=
                    coalesce(first_day, if(last_day IS NULL, {missing_bounds_error}, DATE '0001-01-01'))
        """)
        return FACT_RANGE

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement with the warehouse database temporarily set as the current database."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)
