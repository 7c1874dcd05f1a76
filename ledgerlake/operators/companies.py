"""Views of the store by company: overview, long-run growth and reporting lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.replies import latest_reply
from ledgerlake.operators.statements import join_income

# Company, then the period's last day.
_PERIOD_FILE = r"(?s)\A(.+)-([0-9]{8})\.(?i:pdf)\z"


def _year() -> Column:
    """The fiscal year if it is exactly four digits."""
    return F.when(F.col("fiscal_year").rlike(r"\A[0-9]{4}\z"), F.col("fiscal_year"))


def companies_overview(documents: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per company: filings, first and last four-digit year, and the figures of its latest filing.

    The latest filing is the one with the greatest id in the last year. If a
    table has several statements for it, the one with the greatest id counts.
    """
    latest = F.max(F.when(_year().isNotNull(), F.struct(_year().alias("year"), "id")))
    companies = documents.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("filings"), F.min(_year()).alias("first_year"), latest.alias("_latest")
    ).select("company_name", "filings", "first_year", F.col("_latest.year").alias("last_year"),
             F.col("_latest.id").alias("latest_document_id"))
    for table, figures in (
        ("income_statements", ["revenue", "net_income"]),
        ("balance_sheets", ["total_assets", "total_liabilities"]),
        ("cash_flows", ["operating_cash_flow"]),
    ):
        newest = tables[table].groupBy(F.col("document_id").alias("latest_document_id")).agg(
            *[F.max_by(figure, "id").alias(figure) for figure in figures]
        )
        companies = companies.join(newest, "latest_document_id", "left")
    return companies.select(
        "company_name", "filings", "first_year", "last_year", "latest_document_id",
        "revenue", "net_income", "total_assets", "total_liabilities", "operating_cash_flow",
    )


def revenue_cagr_by_company(documents: DataFrame, incomes: DataFrame) -> DataFrame:
    """Compound annual revenue growth between each company's first and last four-digit fiscal year.

    Of several revenues in a year the one with the greatest document and
    statement id counts. The rate is null when the first revenue is not positive
    or the last one is negative; companies with a single year are left out.
    """
    rows = join_income(documents, incomes).where(_year().isNotNull() & F.col("revenue").isNotNull())
    year = F.col("fiscal_year").cast("int")
    ends = rows.groupBy("company_name").agg(
        F.min(year).alias("first_year"), F.max(year).alias("last_year"),
        F.max_by("revenue", F.struct(-year, "document_id", "statement_id")).alias("first_revenue"),
        F.max_by("revenue", F.struct(year, "document_id", "statement_id")).alias("last_revenue"),
    ).where("last_year > first_year")
    years = F.col("last_year") - F.col("first_year")
    rate = F.pow(F.try_divide("last_revenue", "first_revenue"), 1 / years) - 1
    return ends.select(
        "company_name", "first_year", "last_year", years.alias("years"), "first_revenue", "last_revenue",
        F.when((F.col("first_revenue") > 0) & (F.col("last_revenue") >= 0), F.round(rate * 100, 2)).alias("cagr_percent"),
    )


def filing_latency(messages: DataFrame) -> DataFrame:
    """Days from a fiscal period's end, in the file's name, to the first reply for that company and period.

    Names other than ``<company>-<yyyymmdd>.pdf`` with a real date give no row.
    """
    name = F.col("file_name")
    utc_date = F.to_date(F.to_utc_timestamp("replied_at", F.current_timezone()))
    dated = latest_reply(messages).select(
        F.regexp_extract(name, _PERIOD_FILE, 1).alias("company"),
        F.try_to_date(F.regexp_extract(name, _PERIOD_FILE, 2), "yyyyMMdd").alias("period_end"), "created_at",
    )
    return (
        dated.where("company != '' and period_end is not null")
        .groupBy("company", "period_end").agg(F.min("created_at").alias("replied_at"))
        .select("company", "period_end", F.date_format("period_end", "yyyy").alias("fiscal_year"), "replied_at",
                F.date_diff(utc_date, "period_end").alias("latency_days"))
    )


COMPANIES_OVERVIEW_SQL = """
WITH d AS (SELECT *, CASE WHEN regexp_full_match(fiscal_year, '[0-9]{4}') THEN fiscal_year END AS y FROM filing_documents),
c AS (SELECT company_name, count(*) AS filings, min(y) AS first_year, max(y) AS last_year FROM d GROUP BY company_name),
l AS (SELECT c.*, (SELECT max(id) FROM d WHERE d.company_name = c.company_name AND d.y = c.last_year) AS latest_document_id FROM c)
SELECT company_name, filings, first_year, last_year, latest_document_id, revenue, net_income, total_assets,
       total_liabilities, operating_cash_flow
FROM l
LEFT JOIN (SELECT * FROM income_statements QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY id DESC) = 1) i
  ON i.document_id = latest_document_id
LEFT JOIN (SELECT * FROM balance_sheets QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY id DESC) = 1) b
  ON b.document_id = latest_document_id
LEFT JOIN (SELECT * FROM cash_flows QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY id DESC) = 1) f
  ON f.document_id = latest_document_id
"""
