"""Repair of a loaded store: sound rows to new tables, all others to quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import repair
from ledgerlake.schemas import STORE_TABLES
from ledgerlake.session import cut_lineage
from ledgerlake.sources import read_table, sinks


def store_repair(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write the repaired tables to ``store`` and the rows taken out, whole, to ``quarantine``; list the latter.

    ``tables`` are the four stored tables. They are only read, so they stay as
    they are; switch readers to the repaired ones when the job is done.
    """
    root = out_root.rstrip("/")
    faults = cut_lineage(repair.document_faults(tables["filing_documents"], tables))
    marked = {name: cut_lineage(rows) for name, rows in repair.rows_with_reasons(tables, faults).items()}
    taken_out = {name: rows.where(F.col("reason").isNotNull()) for name, rows in marked.items()}
    sinks.write_tables(taken_out, f"{root}/quarantine")
    sinks.write_tables({name: rows.where(F.col("reason").isNull()).drop("reason") for name, rows in marked.items()}, f"{root}/store")

    listed = []
    for name, ddl in STORE_TABLES.items():
        rows = read_table(spark, f"{root}/quarantine", name, f"{ddl}, reason string")
        document = "id" if name == "filing_documents" else "document_id"
        listed.append(rows.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                                  F.col(document).alias("document_id"), "reason"))
    return reduce(DataFrame.unionByName, listed)
