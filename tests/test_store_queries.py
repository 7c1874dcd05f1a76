"""Report and integrity queries over the stored tables, checked against their reference SQL."""

from __future__ import annotations

import pytest

from ledgerlake import jobs
from ledgerlake.operators import analysis, quality, statements
from tests.conftest import assert_same_rows, duck

CASES = {
    "join_income": statements.JOIN_INCOME_SQL,
    "join_balance": statements.JOIN_BALANCE_SQL,
    "join_income_cash_flow": statements.JOIN_INCOME_CASH_FLOW_SQL,
    "orphan_statements": statements.ORPHAN_STATEMENTS_SQL,
    "statement_row_counts": statements.STATEMENT_ROW_COUNTS_SQL,
    "suspected_fallback_documents": statements.SUSPECTED_FALLBACK_DOCUMENTS_SQL,
    "previous_period": analysis.PREVIOUS_PERIOD_SQL,
    "revenue_growth": analysis.REVENUE_GROWTH_SQL,
    "revenue_growth_global": analysis.REVENUE_GROWTH_GLOBAL_SQL,
    "net_margin": analysis.NET_MARGIN_SQL,
    "assets_liabilities_change": analysis.ASSETS_LIABILITIES_CHANGE_SQL,
    "assets_liabilities_change_global": analysis.ASSETS_LIABILITIES_CHANGE_GLOBAL_SQL,
    "operating_cash_flow_trend": analysis.OPERATING_CASH_FLOW_TREND_SQL,
    "liquidity_indicator": analysis.LIQUIDITY_INDICATOR_SQL,
    "summary_statistics": analysis.SUMMARY_STATISTICS_SQL,
    "summary_statistics_by_company": analysis.SUMMARY_STATISTICS_BY_COMPANY_SQL,
    "summary_statistics_by_year": analysis.SUMMARY_STATISTICS_BY_YEAR_SQL,
    "annual_metrics_wide": analysis.ANNUAL_METRICS_WIDE_SQL,
    "top_growth_companies": analysis.TOP_GROWTH_COMPANIES_SQL,
    "duplicate_company_years": quality.DUPLICATE_COMPANY_YEARS_SQL,
    "fiscal_year_gaps": quality.FISCAL_YEAR_GAPS_SQL,
    "restated_statements": quality.RESTATED_STATEMENTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, odd_dir, name, which):
    folder = f"{data_dir}/sf0.01" if which == "sf0.01" else odd_dir
    got = getattr(jobs, name)(spark, folder).collect()
    expected = duck(folder).execute(CASES[name]).fetchall()
    assert_same_rows(got, expected)


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.fiscal_year: r for r in jobs.revenue_quantiles_by_year(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(
        "SELECT d.fiscal_year, i.revenue FROM income_statements i JOIN filing_documents d "
        "ON i.document_id = d.id WHERE i.revenue IS NOT NULL"
    ).fetchall()
    groups: dict[str, list[float]] = {}
    for y, v in rows:
        groups.setdefault(y, []).append(v)
    assert set(got) == set(groups)
    import math

    for y, values in groups.items():
        values.sort()
        n = len(values)
        assert got[y].statements == n
        for q, col in ((0.5, "p50_revenue"), (0.9, "p90_revenue"), (0.99, "p99_revenue")):
            v = getattr(got[y], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_companies_estimate(spark, sf001):
    got = {r.fiscal_year: r for r in jobs.distinct_companies_by_year(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT fiscal_year, count(*), count(DISTINCT company_name) FROM filing_documents GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for y, docs, names in exact:
        assert got[y].documents == docs
        bound = 0.05 * names if names >= 1000 else 50
        assert abs(got[y].companies - names) <= bound


def test_thousandfold_figures(spark, sf001):
    rows = duck(sf001).execute(
        "SELECT i.id, d.company_name, i.revenue FROM income_statements i JOIN filing_documents d "
        "ON i.document_id = d.id WHERE i.revenue IS NOT NULL"
    ).fetchall()
    by_company: dict[str, list[float]] = {}
    for _, name, revenue in rows:
        by_company.setdefault(name, []).append(revenue)
    got = {r.statement_id: r for r in jobs.thousandfold_figures(spark, sf001).collect()}
    assert got, "the sample holds thousand-fold rows"
    for sid, r in got.items():
        values = sorted(by_company[r.company_name])
        assert r.company_median_revenue in values
        assert 500 <= r.revenue / r.company_median_revenue <= 2000
    # Every row far above a clearly positive median is found.
    for sid, name, revenue in rows:
        values = sorted(by_company[name])
        median = values[(len(values) - 1) // 2]
        if len(values) >= 5 and median > 0 and 700 <= revenue / median <= 1500:
            assert sid in got
