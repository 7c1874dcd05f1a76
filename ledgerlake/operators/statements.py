"""Joins of the statement tables with their documents, and store integrity checks.

Statements and documents both grow with the number of filings, so they are joined
by sorting both sides. Left to itself, Spark broadcasts a table whose files are small,
and well compressed files may take a hundred times their size in every task. Per-document counts are aggregated before any
join, so a document id with many rows is reduced map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.schemas import SECTION_TABLES, SECTIONS

_HEADER = ("company_name", "fiscal_year", "document_type")


def _attach(documents: DataFrame, statements: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    d = documents.select(F.col("id").alias("_doc_id"), *_HEADER)
    s = statements.select(F.col("id").alias("statement_id"), "document_id", *metrics)
    return s.join(d.hint("merge"), s.document_id == d._doc_id, "inner").select(
        "statement_id", "document_id", *_HEADER, *metrics
    )


def join_income(documents: DataFrame, incomes: DataFrame) -> DataFrame:
    """Every income statement with its document's company, year and type."""
    return _attach(documents, incomes, SECTIONS["income_statement"])


def join_balance(documents: DataFrame, balances: DataFrame) -> DataFrame:
    """Every balance sheet with its document's company, year and type."""
    return _attach(documents, balances, SECTIONS["balance_sheet"])


def join_income_cash_flow(documents: DataFrame, incomes: DataFrame, cash_flows: DataFrame) -> DataFrame:
    """One row per (income row, cash-flow row) pair of the same existing document."""
    d = documents.select(F.col("id").alias("document_id"), "company_name", "fiscal_year")
    i = incomes.select(F.col("id").alias("income_id"), "document_id", "revenue", "net_income")
    c = cash_flows.select(F.col("id").alias("cash_flow_id"), "document_id", "operating_cash_flow")
    return (
        i.join(d.hint("merge"), "document_id", "inner")
        .join(c.hint("merge"), "document_id", "inner")
        .select(
            "income_id", "cash_flow_id", "document_id", "company_name", "fiscal_year",
            "revenue", "net_income", "operating_cash_flow",
        )
    )


def orphan_statements(documents: DataFrame, statements: dict[str, DataFrame]) -> DataFrame:
    """Statement rows whose document id matches no stored document (anti-joins)."""
    ids = documents.select(F.col("id").alias("document_id"))
    parts = [
        statements[table]
        .select(F.lit(table).alias("table_name"), F.col("id").alias("statement_id"), "document_id")
        .join(ids, "document_id", "left_anti")
        .select("table_name", "statement_id", "document_id")
        for table in SECTION_TABLES.values()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _rows_per_document(statements: DataFrame, name: str) -> DataFrame:
    return statements.groupBy("document_id").agg(F.count(F.lit(1)).alias(name))


def statement_row_counts(documents: DataFrame, statements: dict[str, DataFrame]) -> DataFrame:
    """Documents without exactly one row in each statement table, with the counts."""
    counts = {
        "income_rows": _rows_per_document(statements["income_statements"], "income_rows"),
        "balance_rows": _rows_per_document(statements["balance_sheets"], "balance_rows"),
        "cash_flow_rows": _rows_per_document(statements["cash_flows"], "cash_flow_rows"),
    }
    out = documents.select(F.col("id").alias("document_id"), "company_name", "fiscal_year")
    for frame in counts.values():
        out = out.join(frame, "document_id", "left")
    filled = out.select(
        "document_id", "company_name", "fiscal_year",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
    return filled.where(
        (F.col("income_rows") != 1) | (F.col("balance_rows") != 1) | (F.col("cash_flow_rows") != 1)
    )


def clean_filings(documents: DataFrame, statements: dict[str, DataFrame]) -> DataFrame:
    """Documents with exactly one row in each statement table, joined to those rows.

    Each statement table is reduced to one row per document id by an aggregate
    (count plus the values of its only row), then joined on the document key.
    """
    def single(table: str, section: str) -> DataFrame:
        metrics = SECTIONS[section]
        prefix = {"income_statements": "income", "balance_sheets": "balance", "cash_flows": "cash_flow"}[table]
        return (
            statements[table]
            .groupBy("document_id")
            .agg(
                F.count(F.lit(1)).alias("_n"),
                F.min("id").alias(f"{prefix}_id"),
                *[F.first(m).alias(m) for m in metrics],
            )
            .where(F.col("_n") == 1)
            .drop("_n")
        )

    out = documents.select(F.col("id").alias("document_id"), "company_name", "fiscal_year")
    for section, table in SECTION_TABLES.items():
        out = out.join(single(table, section), "document_id", "inner")
    return out


def suspected_fallback_documents(documents: DataFrame, statements: dict[str, DataFrame]) -> DataFrame:
    """Stored documents that are the zero-filled stand-in rather than a real filing."""
    stand_in = documents.where(
        (F.col("company_name") == "Unknown")
        & (F.col("fiscal_year") == "2023")
        & (F.col("document_type") == "10-K")
    ).select(F.col("id").alias("document_id"), "created_at")
    out = stand_in
    for section, table in SECTION_TABLES.items():
        all_zero = F.lit(True)
        for m in SECTIONS[section]:
            all_zero = all_zero & F.coalesce(F.col(m) == 0, F.lit(False))
        zeros = (
            statements[table]
            .groupBy("document_id")
            .agg(F.bool_and(all_zero).alias(f"_zero_{table}"))
            .where(F.col(f"_zero_{table}"))
            .select("document_id")
        )
        out = out.join(zeros, "document_id", "left_semi")
    return out.select("document_id", "created_at")


JOIN_INCOME_SQL = """
SELECT i.id AS statement_id, i.document_id, d.company_name, d.fiscal_year, d.document_type,
       i.revenue, i.operating_income, i.net_income
FROM income_statements i JOIN filing_documents d ON i.document_id = d.id
"""

JOIN_BALANCE_SQL = """
SELECT b.id AS statement_id, b.document_id, d.company_name, d.fiscal_year, d.document_type,
       b.total_assets, b.total_liabilities, b.total_equity
FROM balance_sheets b JOIN filing_documents d ON b.document_id = d.id
"""

JOIN_INCOME_CASH_FLOW_SQL = """
SELECT i.id AS income_id, c.id AS cash_flow_id, d.id AS document_id, d.company_name, d.fiscal_year,
       i.revenue, i.net_income, c.operating_cash_flow
FROM filing_documents d
JOIN income_statements i ON i.document_id = d.id
JOIN cash_flows c ON c.document_id = d.id
"""

ORPHAN_STATEMENTS_SQL = """
SELECT 'income_statements' AS table_name, id AS statement_id, document_id FROM income_statements
WHERE document_id NOT IN (SELECT id FROM filing_documents)
UNION ALL
SELECT 'balance_sheets', id, document_id FROM balance_sheets
WHERE document_id NOT IN (SELECT id FROM filing_documents)
UNION ALL
SELECT 'cash_flows', id, document_id FROM cash_flows
WHERE document_id NOT IN (SELECT id FROM filing_documents)
"""

STATEMENT_ROW_COUNTS_SQL = """
SELECT * FROM (
  SELECT d.id AS document_id, d.company_name, d.fiscal_year,
         (SELECT count(*) FROM income_statements s WHERE s.document_id = d.id) AS income_rows,
         (SELECT count(*) FROM balance_sheets s WHERE s.document_id = d.id) AS balance_rows,
         (SELECT count(*) FROM cash_flows s WHERE s.document_id = d.id) AS cash_flow_rows
  FROM filing_documents d
) WHERE income_rows <> 1 OR balance_rows <> 1 OR cash_flow_rows <> 1
"""

SUSPECTED_FALLBACK_DOCUMENTS_SQL = """
SELECT d.id AS document_id, d.created_at FROM filing_documents d
WHERE d.company_name = 'Unknown' AND d.fiscal_year = '2023' AND d.document_type = '10-K'
  AND EXISTS (SELECT 1 FROM income_statements s WHERE s.document_id = d.id)
  AND EXISTS (SELECT 1 FROM balance_sheets s WHERE s.document_id = d.id)
  AND EXISTS (SELECT 1 FROM cash_flows s WHERE s.document_id = d.id)
  AND NOT EXISTS (SELECT 1 FROM income_statements s WHERE s.document_id = d.id
      AND NOT (coalesce(s.revenue = 0, false) AND coalesce(s.operating_income = 0, false)
               AND coalesce(s.net_income = 0, false)))
  AND NOT EXISTS (SELECT 1 FROM balance_sheets s WHERE s.document_id = d.id
      AND NOT (coalesce(s.total_assets = 0, false) AND coalesce(s.total_liabilities = 0, false)
               AND coalesce(s.total_equity = 0, false)))
  AND NOT EXISTS (SELECT 1 FROM cash_flows s WHERE s.document_id = d.id
      AND NOT (coalesce(s.operating_cash_flow = 0, false) AND coalesce(s.investing_cash_flow = 0, false)
               AND coalesce(s.financing_cash_flow = 0, false)))
"""
