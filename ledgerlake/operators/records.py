"""Filing records to stored tables: classification, keyed projections and snapshots.

A record is a file name plus the twelve fields. Tables take only ``ok`` records;
each gets the stable key of its file name, so a rerun writes the same ids, and a
document row and its three statement rows share that key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import stable_document_id
from ledgerlake.schemas import (
    FALLBACK_HEADER,
    FALLBACK_METRIC,
    HEADER_FIELDS,
    SECTION_TABLES,
    SECTIONS,
    STATUS_FALLBACK,
    STATUS_OK,
    STATUS_REJECTED,
)
from ledgerlake.session import run_stamp


def flatten_record(section_col_prefix: str = "") -> list[Column]:
    """Columns for the twelve fields of a nested record (null where a section is null)."""
    out = [F.col(f"{section_col_prefix}document_info.{h}").alias(h) for h in HEADER_FIELDS]
    for section, metrics in SECTIONS.items():
        out += [F.col(f"{section_col_prefix}{section}.{m}").alias(m) for m in metrics]
    return out


def export_status() -> Column:
    """Status of a nested exported record: stand-in, incomplete (rejected) or ok."""
    stand_in = F.lit(True)
    for h in HEADER_FIELDS:
        stand_in = stand_in & (F.col(f"document_info.{h}") == F.lit(FALLBACK_HEADER[h]))
    for section, metrics in SECTIONS.items():
        stand_in = stand_in & F.col(section).isNotNull()
        for m in metrics:
            stand_in = stand_in & (F.col(f"{section}.{m}") == F.lit(FALLBACK_METRIC))
    incomplete = F.col("document_info").isNull()
    for section in SECTIONS:
        incomplete = incomplete | F.col(section).isNull()
    for h in HEADER_FIELDS:
        incomplete = incomplete | F.col(f"document_info.{h}").isNull()
    return (
        F.when(F.coalesce(stand_in, F.lit(False)), F.lit(STATUS_FALLBACK))
        .when(incomplete, F.lit(STATUS_REJECTED))
        .otherwise(F.lit(STATUS_OK))
    )


def latest_export_per_file(exports: DataFrame) -> DataFrame:
    """Each file's record from its most recent export, with the export count and status."""
    nested = ["document_info", *SECTIONS]
    latest = exports.groupBy("file_name").agg(
        F.max_by(F.struct("exported_at", *nested), F.col("exported_at")).alias("_r"),
        F.count(F.lit(1)).alias("exports"),
    )
    return latest.select(
        "file_name", F.col("_r.exported_at").alias("exported_at"), "exports",
        *[F.col(f"_r.{c}").alias(c) for c in nested],
    ).select(
        "file_name", "exported_at", "exports", export_status().alias("status"), *flatten_record()
    )


def build_documents(ok_records: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Documents table rows: stable id, the header fields unchanged, the load time."""
    return ok_records.select(
        stable_document_id(F.col("file_name")).alias("id"),
        *HEADER_FIELDS,
        F.lit(loaded_at).cast("timestamp").alias("created_at"),
    )


def build_statements(ok_records: DataFrame, section: str, loaded_at: dt.datetime) -> DataFrame:
    """One statement table's rows; the statement id equals its document id."""
    key = stable_document_id(F.col("file_name"))
    return ok_records.select(
        key.alias("id"),
        key.alias("document_id"),
        *[F.col(m).cast("double").alias(m) for m in SECTIONS[section]],
        F.lit(loaded_at).cast("timestamp").alias("created_at"),
    )


def build_tables(ok_records: DataFrame, loaded_at: dt.datetime) -> dict[str, DataFrame]:
    """The four stored tables from the same accepted records."""
    tables = {"filing_documents": build_documents(ok_records, loaded_at)}
    for section, table in SECTION_TABLES.items():
        tables[table] = build_statements(ok_records, section, loaded_at)
    return tables


def statement_snapshots(ok_records: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Long snapshot rows: three per category per record, stamped with the run."""
    parts = []
    for section, table in SECTION_TABLES.items():
        parts.append(
            ok_records.select(
                "file_name",
                F.lit(table).alias("category"),
                F.col("company_name").alias("company"),
                "fiscal_year",
                *[F.col(m).cast("double") for m in SECTIONS[section]],
            ).unpivot(
                ["file_name", "category", "company", "fiscal_year"], list(SECTIONS[section]), "metric", "value"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("run_ts", F.lit(run_stamp(run_time)))


LATEST_EXPORT_PER_FILE_SQL = """
SELECT file_name, exported_at, exports,
  CASE WHEN coalesce(company_name = 'Unknown' AND fiscal_year = '2023' AND document_type = '10-K'
         AND inc IS NOT NULL AND bal IS NOT NULL AND cf IS NOT NULL
         AND revenue = 0 AND operating_income = 0 AND net_income = 0
         AND total_assets = 0 AND total_liabilities = 0 AND total_equity = 0
         AND operating_cash_flow = 0 AND investing_cash_flow = 0 AND financing_cash_flow = 0, false) THEN 'fallback'
       WHEN di IS NULL OR inc IS NULL OR bal IS NULL OR cf IS NULL
         OR company_name IS NULL OR fiscal_year IS NULL OR document_type IS NULL THEN 'rejected'
       ELSE 'ok' END AS status,
  company_name, fiscal_year, document_type, revenue, operating_income, net_income,
  total_assets, total_liabilities, total_equity, operating_cash_flow, investing_cash_flow, financing_cash_flow
FROM (
  SELECT file_name, exported_at, count(*) OVER (PARTITION BY file_name) AS exports,
         document_info AS di, income_statement AS inc, balance_sheet AS bal, cash_flow AS cf,
         document_info.company_name AS company_name, document_info.fiscal_year AS fiscal_year,
         document_info.document_type AS document_type,
         income_statement.revenue AS revenue, income_statement.operating_income AS operating_income,
         income_statement.net_income AS net_income, balance_sheet.total_assets AS total_assets,
         balance_sheet.total_liabilities AS total_liabilities, balance_sheet.total_equity AS total_equity,
         cash_flow.operating_cash_flow AS operating_cash_flow, cash_flow.investing_cash_flow AS investing_cash_flow,
         cash_flow.financing_cash_flow AS financing_cash_flow,
         row_number() OVER (PARTITION BY file_name ORDER BY exported_at DESC) AS rn
  FROM extracted_records
) WHERE rn = 1
"""
