"""The report metrics over the stored tables.

Company series compare rows with the same ``company_name`` exactly as stored;
the ``*_global`` variants use one series over all filings, which suits a
store that holds a single company. Every growth figure divides by the signed previous
value; ``pct`` gives null for a zero or null operand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import avg_billions, pct
from ledgerlake.operators.series import SERIES_ORDER, previous_row
from ledgerlake.operators.statements import clean_filings, join_balance, join_income, join_income_cash_flow

COMPANY = ("company_name",)


def previous_period(documents: DataFrame, incomes: DataFrame, by: Sequence[str] = COMPANY) -> DataFrame:
    """Each income statement with the previous filing's year and figures in its series."""
    rows = join_income(documents, incomes)
    carried = previous_row(
        rows, by, SERIES_ORDER, ["fiscal_year", "revenue", "operating_income", "net_income"]
    )
    return carried.select(
        "statement_id", "document_id", "company_name", "fiscal_year",
        "prev_fiscal_year", "prev_revenue", "prev_operating_income", "prev_net_income",
    )


def growth_from_rows(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Revenue growth over joined income rows, series keyed by ``by``."""
    carried = previous_row(rows, by, SERIES_ORDER, ["revenue"])
    return carried.where(F.col("prev_revenue").isNotNull()).select(
        "statement_id", "document_id", *by, "fiscal_year",
        pct(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")).alias("revenue_growth_percent"),
    )


def revenue_growth(documents: DataFrame, incomes: DataFrame, by: Sequence[str] = COMPANY) -> DataFrame:
    """Year-over-year revenue growth percent; rows without a previous revenue drop out."""
    rows = join_income(documents, incomes).select(
        "statement_id", "document_id", *by, "fiscal_year", "revenue"
    )
    return growth_from_rows(rows, by)


def revenue_growth_global(documents: DataFrame, incomes: DataFrame) -> DataFrame:
    """Revenue growth over one series of all filings, companies not separated."""
    return revenue_growth(documents, incomes, by=())


def net_margin(documents: DataFrame, incomes: DataFrame) -> DataFrame:
    """Net income as a percent of revenue for every joined income statement."""
    return join_income(documents, incomes).select(
        "statement_id", "document_id", "company_name", "fiscal_year",
        pct(F.col("net_income"), F.col("revenue")).alias("net_margin_percent"),
    )


def assets_liabilities_change(
    documents: DataFrame, balances: DataFrame, by: Sequence[str] = COMPANY
) -> DataFrame:
    """Year-over-year change of total assets and liabilities; needs a previous assets value."""
    rows = join_balance(documents, balances).select(
        "statement_id", "document_id", *by, "fiscal_year", "total_assets", "total_liabilities"
    )
    carried = previous_row(rows, by, SERIES_ORDER, ["total_assets", "total_liabilities"])
    prev_a, prev_l = F.col("prev_total_assets"), F.col("prev_total_liabilities")
    return carried.where(prev_a.isNotNull()).select(
        "statement_id", "document_id", *by, "fiscal_year",
        pct(F.col("total_assets") - prev_a, prev_a).alias("assets_change_percent"),
        pct(F.col("total_liabilities") - prev_l, prev_l).alias("liabilities_change_percent"),
    )


def assets_liabilities_change_global(documents: DataFrame, balances: DataFrame) -> DataFrame:
    """Assets and liabilities change over one series of all filings."""
    return assets_liabilities_change(documents, balances, by=())


def operating_cash_flow_trend(documents: DataFrame, incomes: DataFrame, cash_flows: DataFrame) -> DataFrame:
    """Operating cash flow and its percent of revenue per income and cash-flow pair."""
    return join_income_cash_flow(documents, incomes, cash_flows).select(
        "income_id", "cash_flow_id", "document_id", "company_name", "fiscal_year", "operating_cash_flow",
        pct(F.col("operating_cash_flow"), F.col("revenue")).alias("ocf_to_revenue_percent"),
    )


def liquidity_indicator(documents: DataFrame, balances: DataFrame) -> DataFrame:
    """Net assets as a percent of total liabilities; equity is not read."""
    return join_balance(documents, balances).select(
        "statement_id", "document_id", "company_name", "fiscal_year",
        pct(F.col("total_assets") - F.col("total_liabilities"), F.col("total_liabilities"))
        .alias("liquidity_ratio_percent"),
    )


def summary_statistics(
    documents: DataFrame, incomes: DataFrame, cash_flows: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Billion-dollar averages of revenue, net income and operating cash flow.

    Ungrouped it is always exactly one row (all null without pairs); grouped it
    adds the group columns and the number of pairs. Partial and final hash
    aggregates keep a large group from landing whole on one task.
    """
    pairs = join_income_cash_flow(documents, incomes, cash_flows)
    averages = [
        avg_billions(F.col("revenue")).alias("avg_revenue_billions"),
        avg_billions(F.col("net_income")).alias("avg_net_income_billions"),
        avg_billions(F.col("operating_cash_flow")).alias("avg_operating_cash_flow_billions"),
    ]
    if not by:
        return pairs.agg(*averages)
    return pairs.groupBy(*by).agg(F.count(F.lit(1)).alias("pairs"), *averages)


def annual_metrics_wide(documents: DataFrame, statements: dict[str, DataFrame]) -> DataFrame:
    """All six report percentages side by side for every clean filing.

    Clean filings have exactly one row in each statement table; series run over
    clean filings only, first rows included with null growth.
    """
    clean = clean_filings(documents, statements).withColumnRenamed("income_id", "statement_id")
    carried = previous_row(
        clean, COMPANY, SERIES_ORDER, ["revenue", "total_assets", "total_liabilities"]
    )
    c = F.col
    return carried.select(
        "document_id", "company_name", "fiscal_year",
        pct(c("revenue") - c("prev_revenue"), c("prev_revenue")).alias("revenue_growth_percent"),
        pct(c("net_income"), c("revenue")).alias("net_margin_percent"),
        pct(c("total_assets") - c("prev_total_assets"), c("prev_total_assets")).alias("assets_change_percent"),
        pct(c("total_liabilities") - c("prev_total_liabilities"), c("prev_total_liabilities"))
        .alias("liabilities_change_percent"),
        pct(c("operating_cash_flow"), c("revenue")).alias("ocf_to_revenue_percent"),
        pct(c("total_assets") - c("total_liabilities"), c("total_liabilities")).alias("liquidity_ratio_percent"),
    )


def top_growth_companies(documents: DataFrame, incomes: DataFrame, k: int = 10) -> DataFrame:
    """Per fiscal year, the ``k`` income statements with the highest revenue growth.

    A rank filter over a window lets the planner insert a per-task group limit
    before the shuffle, so each task sends at most ``k`` rows per year.
    """
    growth = revenue_growth(documents, incomes).where(F.col("revenue_growth_percent").isNotNull())
    w = Window.partitionBy("fiscal_year").orderBy(
        F.col("revenue_growth_percent").desc(), F.col("company_name").asc(), F.col("statement_id").asc()
    )
    return (
        growth.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "fiscal_year", F.col("rank").cast("int").alias("rank"), "statement_id", "company_name",
            "revenue_growth_percent",
        )
    )


def order_by_year(df: DataFrame, by: Sequence[str] = COMPANY, ties: Sequence[str] = ()) -> DataFrame:
    """Rows in series order (``by`` columns, then fiscal year as text) for a readable report.

    A global sort: Spark range-partitions on all sort keys and keeps equal keys
    together. ``ties`` orders rows of one company and year; give columns that
    tell them apart, so that a very large company is split between tasks.
    """
    return df.orderBy(*by, "fiscal_year", *ties)


def revenue_quantiles_by_year(documents: DataFrame, incomes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of revenue per fiscal year.

    ``percentile_approx`` keeps a mergeable sketch per group, so each task
    summarises its rows before the shuffle; rank error is at most n / accuracy.
    """
    rows = join_income(documents, incomes).where(F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("statements"), q.alias("_q")).select(
        "fiscal_year", "statements",
        F.col("_q")[0].alias("p50_revenue"), F.col("_q")[1].alias("p90_revenue"), F.col("_q")[2].alias("p99_revenue"),
    )


def distinct_companies_by_year(documents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact documents and HyperLogLog-estimated distinct company names per fiscal year."""
    return documents.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("documents"),
        F.approx_count_distinct("company_name", rsd).alias("companies"),
    )


# Reference SQL (DuckDB) for the report metrics over the stored tables.
PREVIOUS_PERIOD_SQL = """
SELECT i.id AS statement_id, i.document_id, d.company_name, d.fiscal_year,
       lag(d.fiscal_year) OVER w AS prev_fiscal_year, lag(i.revenue) OVER w AS prev_revenue,
       lag(i.operating_income) OVER w AS prev_operating_income, lag(i.net_income) OVER w AS prev_net_income
FROM income_statements i JOIN filing_documents d ON i.document_id = d.id
WINDOW w AS (PARTITION BY d.company_name ORDER BY d.fiscal_year, i.document_id, i.id)
"""

REVENUE_GROWTH_SQL = """
SELECT statement_id, document_id, company_name, fiscal_year,
       round((revenue - prev_revenue) / nullif(prev_revenue, 0) * 100, 2) + 0.0 AS revenue_growth_percent
FROM (
  SELECT i.id AS statement_id, i.document_id, d.company_name, d.fiscal_year, i.revenue,
         lag(i.revenue) OVER (PARTITION BY d.company_name ORDER BY d.fiscal_year, i.document_id, i.id) AS prev_revenue
  FROM income_statements i JOIN filing_documents d ON i.document_id = d.id
) WHERE prev_revenue IS NOT NULL
"""

REVENUE_GROWTH_GLOBAL_SQL = """
SELECT statement_id, document_id, fiscal_year,
       round((revenue - prev_revenue) / nullif(prev_revenue, 0) * 100, 2) + 0.0 AS revenue_growth_percent
FROM (
  SELECT i.id AS statement_id, i.document_id, d.fiscal_year, i.revenue,
         lag(i.revenue) OVER (ORDER BY d.fiscal_year, i.document_id, i.id) AS prev_revenue
  FROM income_statements i JOIN filing_documents d ON i.document_id = d.id
) WHERE prev_revenue IS NOT NULL
"""

NET_MARGIN_SQL = """
SELECT i.id AS statement_id, i.document_id, d.company_name, d.fiscal_year,
       round(i.net_income / nullif(i.revenue, 0) * 100, 2) + 0.0 AS net_margin_percent
FROM income_statements i JOIN filing_documents d ON i.document_id = d.id
"""

ASSETS_LIABILITIES_CHANGE_SQL = """
SELECT statement_id, document_id, company_name, fiscal_year,
       round((total_assets - pa) / nullif(pa, 0) * 100, 2) + 0.0 AS assets_change_percent,
       round((total_liabilities - pl) / nullif(pl, 0) * 100, 2) + 0.0 AS liabilities_change_percent
FROM (
  SELECT b.id AS statement_id, b.document_id, d.company_name, d.fiscal_year, b.total_assets, b.total_liabilities,
         lag(b.total_assets) OVER w AS pa, lag(b.total_liabilities) OVER w AS pl
  FROM balance_sheets b JOIN filing_documents d ON b.document_id = d.id
  WINDOW w AS (PARTITION BY d.company_name ORDER BY d.fiscal_year, b.document_id, b.id)
) WHERE pa IS NOT NULL
"""

ASSETS_LIABILITIES_CHANGE_GLOBAL_SQL = """
SELECT statement_id, document_id, fiscal_year,
       round((total_assets - pa) / nullif(pa, 0) * 100, 2) + 0.0 AS assets_change_percent,
       round((total_liabilities - pl) / nullif(pl, 0) * 100, 2) + 0.0 AS liabilities_change_percent
FROM (
  SELECT b.id AS statement_id, b.document_id, d.fiscal_year, b.total_assets, b.total_liabilities,
         lag(b.total_assets) OVER w AS pa, lag(b.total_liabilities) OVER w AS pl
  FROM balance_sheets b JOIN filing_documents d ON b.document_id = d.id
  WINDOW w AS (ORDER BY d.fiscal_year, b.document_id, b.id)
) WHERE pa IS NOT NULL
"""

OPERATING_CASH_FLOW_TREND_SQL = """
SELECT i.id AS income_id, c.id AS cash_flow_id, d.id AS document_id, d.company_name, d.fiscal_year,
       c.operating_cash_flow,
       round(c.operating_cash_flow / nullif(i.revenue, 0) * 100, 2) + 0.0 AS ocf_to_revenue_percent
FROM filing_documents d
JOIN income_statements i ON i.document_id = d.id
JOIN cash_flows c ON c.document_id = d.id
"""

LIQUIDITY_INDICATOR_SQL = """
SELECT b.id AS statement_id, b.document_id, d.company_name, d.fiscal_year,
       round((b.total_assets - b.total_liabilities) / nullif(b.total_liabilities, 0) * 100, 2) + 0.0
         AS liquidity_ratio_percent
FROM balance_sheets b JOIN filing_documents d ON b.document_id = d.id
"""

_PAIRS = """
FROM filing_documents d
JOIN income_statements i ON i.document_id = d.id
JOIN cash_flows c ON c.document_id = d.id
"""

SUMMARY_STATISTICS_SQL = f"""
SELECT round(avg(i.revenue / 1000), 2) + 0.0 AS avg_revenue_billions,
       round(avg(i.net_income / 1000), 2) + 0.0 AS avg_net_income_billions,
       round(avg(c.operating_cash_flow / 1000), 2) + 0.0 AS avg_operating_cash_flow_billions
{_PAIRS}
"""

SUMMARY_STATISTICS_BY_COMPANY_SQL = f"""
SELECT d.company_name, count(*) AS pairs,
       round(avg(i.revenue / 1000), 2) + 0.0 AS avg_revenue_billions,
       round(avg(i.net_income / 1000), 2) + 0.0 AS avg_net_income_billions,
       round(avg(c.operating_cash_flow / 1000), 2) + 0.0 AS avg_operating_cash_flow_billions
{_PAIRS}
GROUP BY d.company_name
"""

SUMMARY_STATISTICS_BY_YEAR_SQL = f"""
SELECT d.fiscal_year, count(*) AS pairs,
       round(avg(i.revenue / 1000), 2) + 0.0 AS avg_revenue_billions,
       round(avg(i.net_income / 1000), 2) + 0.0 AS avg_net_income_billions,
       round(avg(c.operating_cash_flow / 1000), 2) + 0.0 AS avg_operating_cash_flow_billions
{_PAIRS}
GROUP BY d.fiscal_year
"""

ANNUAL_METRICS_WIDE_SQL = """
WITH one AS (
  SELECT d.id AS document_id, d.company_name, d.fiscal_year,
         min(i.id) AS statement_id, min(i.revenue) AS revenue, min(i.net_income) AS net_income,
         min(b.total_assets) AS total_assets, min(b.total_liabilities) AS total_liabilities,
         min(c.operating_cash_flow) AS operating_cash_flow
  FROM filing_documents d
  JOIN income_statements i ON i.document_id = d.id
  JOIN balance_sheets b ON b.document_id = d.id
  JOIN cash_flows c ON c.document_id = d.id
  GROUP BY d.id, d.company_name, d.fiscal_year
  HAVING count(*) = 1
), s AS (
  SELECT *, lag(revenue) OVER w AS pr, lag(total_assets) OVER w AS pa, lag(total_liabilities) OVER w AS pl
  FROM one WINDOW w AS (PARTITION BY company_name ORDER BY fiscal_year, document_id, statement_id)
)
SELECT document_id, company_name, fiscal_year,
       round((revenue - pr) / nullif(pr, 0) * 100, 2) + 0.0 AS revenue_growth_percent,
       round(net_income / nullif(revenue, 0) * 100, 2) + 0.0 AS net_margin_percent,
       round((total_assets - pa) / nullif(pa, 0) * 100, 2) + 0.0 AS assets_change_percent,
       round((total_liabilities - pl) / nullif(pl, 0) * 100, 2) + 0.0 AS liabilities_change_percent,
       round(operating_cash_flow / nullif(revenue, 0) * 100, 2) + 0.0 AS ocf_to_revenue_percent,
       round((total_assets - total_liabilities) / nullif(total_liabilities, 0) * 100, 2) + 0.0
         AS liquidity_ratio_percent
FROM s
"""

TOP_GROWTH_COMPANIES_SQL = f"""
SELECT fiscal_year, CAST(rank AS INTEGER) AS rank, statement_id, company_name, revenue_growth_percent FROM (
  SELECT *, row_number() OVER (PARTITION BY fiscal_year
            ORDER BY revenue_growth_percent DESC, company_name ASC, statement_id ASC) AS rank
  FROM ({REVENUE_GROWTH_SQL}) WHERE revenue_growth_percent IS NOT NULL
) WHERE rank <= 10
"""
