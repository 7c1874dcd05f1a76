"""Explicit-schema readers for the stored and input tables.

Every table lives at ``<root>/<name>.parquet`` (a file or a folder of parts). The
schema is always given, never inferred, so column pruning and filter pushdown
reach the Parquet scan and a drifting file cannot change a job's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import STORE_TABLES, TABLE_DDL


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, ddl: str | None = None) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    schema = ddl or TABLE_DDL[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four stored tables, keyed by table name."""
    return {name: read_table(spark, root, name) for name in STORE_TABLES}
