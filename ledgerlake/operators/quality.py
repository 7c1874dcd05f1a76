"""Data-quality views of the store: repeated loads, gaps, and company-name spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import name_key
from ledgerlake.operators.analysis import growth_from_rows
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.series import previous_row_by_window
from ledgerlake.operators.statements import join_income
from ledgerlake.schemas import SECTION_TABLES, SECTIONS
from ledgerlake.session import cut_lineage


def duplicate_company_years(documents: DataFrame) -> DataFrame:
    """Company and fiscal-year pairs stored more than once, with the id range."""
    return (
        documents.groupBy("company_name", "fiscal_year")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("documents") >= 2)
    )


def fiscal_year_gaps(documents: DataFrame) -> DataFrame:
    """Missing fiscal years inside each company's series of four-digit years.

    Years are made distinct per company first, so a series holds at most one
    row per calendar year and the per-company window stays small however many
    documents a company has.
    """
    years = (
        documents.where(F.col("fiscal_year").rlike(r"\A[0-9]{4}\z"))
        .select("company_name", F.col("fiscal_year").try_cast("int").alias("year"))
        .distinct()
    )
    prev = previous_row_by_window(years, ["company_name"], ["year"], ["year"])
    return prev.where(F.col("year") - F.col("prev_year") > 1).select(
        "company_name",
        F.col("prev_year").alias("after_year"),
        F.col("year").alias("before_year"),
        (F.col("year") - F.col("prev_year") - 1).alias("missing_years"),
    )


def company_name_variants(documents: DataFrame) -> DataFrame:
    """Name keys (case, spacing, '.' and ',' ignored) with two or more stored spellings.

    Documents are first reduced to one row per distinct spelling (a partial
    aggregate), so the per-key list is bounded by spellings, not by documents.
    """
    spellings = documents.groupBy("company_name").agg(F.count(F.lit(1)).alias("_docs"))
    keyed = spellings.withColumn("name_key", name_key(F.col("company_name")))
    return (
        keyed.groupBy("name_key")
        .agg(
            F.count(F.lit(1)).cast("int").alias("spellings"),
            F.sum("_docs").cast("bigint").alias("documents"),
            F.array_sort(F.collect_list("company_name")).alias("spelling_list"),
        )
        .where(F.col("spellings") >= 2)
    )


def revenue_growth_by_name_key(documents: DataFrame, incomes: DataFrame) -> DataFrame:
    """Revenue growth with one series per normalised company name."""
    rows = join_income(documents, incomes).select(
        "statement_id", "document_id", name_key(F.col("company_name")).alias("name_key"), "fiscal_year", "revenue"
    )
    return growth_from_rows(rows, ["name_key"])


TICKER_FILE = r"^([a-z]+)-[0-9]{8}\.pdf$"


def company_name_clusters(records: DataFrame) -> DataFrame:
    """Company names linked through shared tickers, transitively, one cluster per company.

    Names and tickers form one graph; a cluster is named by its smallest company
    name, whatever the number of links between two names.
    """
    name = F.col("document_info.company_name")
    links = (
        records.where(name.isNotNull() & (name != "Unknown") & F.col("file_name").rlike(TICKER_FILE))
        .select(F.concat(F.lit("n"), name).alias("name_node"),
                F.concat(F.lit("t"), F.regexp_extract("file_name", TICKER_FILE, 1)).alias("ticker_node"))
        .distinct()
    )
    found = (
        connected_components(links, "name_node", "ticker_node")
        .where(F.col("node").startswith("n"))
        .select(F.expr("substring(node, 2)").alias("company_name"), F.expr("substring(component, 2)").alias("cluster"))
    )
    sizes = found.groupBy("cluster").agg(F.count(F.lit(1)).cast("int").alias("names_in_cluster"))
    return found.join(sizes, "cluster").select("company_name", "cluster", "names_in_cluster")


DUPLICATE_COMPANY_YEARS_SQL = """
SELECT company_name, fiscal_year, count(*) AS documents, min(id) AS first_id, max(id) AS last_id
FROM filing_documents GROUP BY company_name, fiscal_year HAVING count(*) >= 2
"""

FISCAL_YEAR_GAPS_SQL = """
SELECT company_name, prev_year AS after_year, year AS before_year, year - prev_year - 1 AS missing_years
FROM (
  SELECT company_name, year, lag(year) OVER (PARTITION BY company_name ORDER BY year) AS prev_year
  FROM (SELECT DISTINCT company_name, CAST(fiscal_year AS INTEGER) AS year FROM filing_documents
        WHERE regexp_full_match(fiscal_year, '[0-9]{4}'))
) WHERE year - prev_year > 1
"""


def restated_statements(statements: dict[str, DataFrame]) -> DataFrame:
    """Documents with several rows in one statement table whose figures differ.

    One row per (table, document): the number of rows, the number of distinct
    figure sets, and the earliest and latest statement ids by load time. The
    distinct count is planned as a partial aggregate, so a document with very
    many rows is still reduced on each task first.
    """
    parts = []
    for section, table in SECTION_TABLES.items():
        metrics = SECTIONS[section]
        order = F.struct("created_at", "id")
        parts.append(
            statements[table]
            .groupBy("document_id")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct(F.struct(*metrics)).cast("int").alias("versions"),
                F.min_by("id", order).alias("first_statement_id"),
                F.max_by("id", order).alias("last_statement_id"),
            )
            .where((F.col("rows") >= 2) & (F.col("versions") >= 2))
            .select(F.lit(table).alias("table_name"), "document_id", "rows", "versions",
                    "first_statement_id", "last_statement_id")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# A figure this many times the company's median (within the band) looks like a unit slip.
THOUSANDFOLD_BAND = (500.0, 2000.0)


def thousandfold_figures(documents: DataFrame, incomes: DataFrame, band=THOUSANDFOLD_BAND) -> DataFrame:
    """Income statements whose revenue is roughly a thousand times the company's median revenue.

    Medians come from a per-company ``percentile_approx`` (a mergeable sketch, so
    a very large company is summarised on each task before the shuffle) and are
    written first: adaptive execution can then split a very large company's rows
    in the join back.
    """
    rows = join_income(documents, incomes).where(F.col("revenue").isNotNull())
    medians = cut_lineage(rows.groupBy("company_name").agg(
        F.percentile_approx("revenue", 0.5, 10000).alias("company_median_revenue")
    ))
    low, high = band
    ratio = F.try_divide(F.col("revenue"), F.col("company_median_revenue"))
    return (
        rows.join(medians, "company_name")
        .where(F.col("company_median_revenue") > 0)
        .select("statement_id", "document_id", "company_name", "fiscal_year", "revenue",
                "company_median_revenue", ratio.alias("ratio"))
        .where((F.col("ratio") >= low) & (F.col("ratio") <= high))
    )


RESTATED_STATEMENTS_SQL = """
SELECT table_name, document_id, rows, versions, first_statement_id, last_statement_id FROM (
  SELECT 'income_statements' AS table_name, document_id, count(*) AS rows,
         CAST(count(DISTINCT (revenue, operating_income, net_income)) AS INTEGER) AS versions,
         arg_min(id, (created_at, id)) AS first_statement_id, arg_max(id, (created_at, id)) AS last_statement_id
  FROM income_statements GROUP BY document_id
  UNION ALL
  SELECT 'balance_sheets', document_id, count(*),
         CAST(count(DISTINCT (total_assets, total_liabilities, total_equity)) AS INTEGER),
         arg_min(id, (created_at, id)), arg_max(id, (created_at, id))
  FROM balance_sheets GROUP BY document_id
  UNION ALL
  SELECT 'cash_flows', document_id, count(*),
         CAST(count(DISTINCT (operating_cash_flow, investing_cash_flow, financing_cash_flow)) AS INTEGER),
         arg_min(id, (created_at, id)), arg_max(id, (created_at, id))
  FROM cash_flows GROUP BY document_id
) WHERE rows >= 2 AND versions >= 2
"""
