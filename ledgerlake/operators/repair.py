"""Which stored rows to take out so that each document has one row in every statement table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.statements import suspected_fallback_documents
from ledgerlake.schemas import SECTION_TABLES


def document_faults(documents: DataFrame, statements: dict[str, DataFrame]) -> DataFrame:
    """Every document id with its ``fault`` (null if sound) and its latest row ``latest_<table>`` per statement table."""
    order = F.struct("created_at", "id")
    found = documents.select(F.col("id").alias("document_id")).distinct()
    for table in SECTION_TABLES.values():
        latest = statements[table].groupBy("document_id").agg(F.max(order).alias(f"latest_{table}"))
        found = found.join(latest, "document_id", "left")
    stand_ins = suspected_fallback_documents(documents, statements).select("document_id").distinct()
    found = found.join(stand_ins.withColumn("_stand_in", F.lit(True)), "document_id", "left")
    lacking = reduce(lambda a, b: a | b, [F.col(f"latest_{t}").isNull() for t in SECTION_TABLES.values()])
    fault = F.when(F.col("_stand_in"), "stand_in").when(lacking, "incomplete")
    return found.select("document_id", fault.alias("fault"), *[f"latest_{t}" for t in SECTION_TABLES.values()])


def rows_with_reasons(tables: dict[str, DataFrame], faults: DataFrame) -> dict[str, DataFrame]:
    """The stored tables with ``reason``: why a row must go, or null if it stays.

    A row goes as ``orphan`` without a document, ``stand_in`` or ``incomplete``
    with its whole document, or ``superseded`` by a later row of the document.
    """
    out = {}
    for name, rows in tables.items():
        if name not in SECTION_TABLES.values():
            verdicts = faults.select(F.col("document_id").alias("id"), F.col("fault").alias("reason"))
            out[name] = rows.join(verdicts, "id", "left").select(*rows.columns, "reason")
            continue
        verdicts = faults.select("document_id", "fault", F.col(f"latest_{name}").alias("_latest"), F.lit(True).alias("_known"))
        newest = F.struct("created_at", "id").eqNullSafe(F.col("_latest"))
        reason = F.when(F.col("_known").isNull(), "orphan").when(F.col("fault").isNotNull(), F.col("fault")).when(~newest, "superseded")
        out[name] = rows.join(verdicts, "document_id", "left").select(*rows.columns, reason.alias("reason"))
    return out
