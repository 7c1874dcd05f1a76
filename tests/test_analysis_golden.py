"""Report metrics on three filings with known results and on edge cases."""

from __future__ import annotations

from ledgerlake.operators import analysis
from tests.helpers import GOLDEN, STAND_IN, record, store


def by_year(df, col):
    return {r.fiscal_year: getattr(r, col) for r in df.collect()}


def test_golden_report_values(spark):
    d, t = store(spark, GOLDEN)
    inc, bal, cf = t["income_statements"], t["balance_sheets"], t["cash_flows"]
    assert by_year(analysis.revenue_growth(d, inc), "revenue_growth_percent") == {"2021": 33.26, "2022": 7.79}
    assert by_year(analysis.revenue_growth_global(d, inc), "revenue_growth_percent") == {"2021": 33.26, "2022": 7.79}
    assert by_year(analysis.net_margin(d, inc), "net_margin_percent") == {"2020": 20.91, "2021": 25.88, "2022": 25.31}
    change = analysis.assets_liabilities_change(d, bal)
    assert by_year(change, "assets_change_percent") == {"2021": 8.37, "2022": 0.5}
    assert by_year(change, "liabilities_change_percent") == {"2021": 11.36, "2022": 4.92}
    ocf = analysis.operating_cash_flow_trend(d, inc, cf)
    assert by_year(ocf, "operating_cash_flow") == {"2020": 80674.0, "2021": 104038.0, "2022": 122151.0}
    assert by_year(ocf, "ocf_to_revenue_percent") == {"2020": 29.39, "2021": 28.44, "2022": 30.98}
    assert by_year(analysis.liquidity_indicator(d, bal), "liquidity_ratio_percent") == {
        "2020": 25.27, "2021": 21.91, "2022": 16.77}
    summary = analysis.summary_statistics(d, inc, cf).collect()
    assert [tuple(r) for r in summary] == [(344.89, 83.96, 102.29)]


def test_company_series_are_separate(spark):
    rows = [
        record("a1.pdf", "A", "2020", revenue=100.0),
        record("a2.pdf", "A", "2022", revenue=150.0),
        record("b1.pdf", "B", "2021", revenue=50.0),
    ]
    d, t = store(spark, rows)
    per_company = [(r.company_name, r.fiscal_year, r.revenue_growth_percent)
                   for r in analysis.revenue_growth(d, t["income_statements"]).collect()]
    assert per_company == [("A", "2022", 50.0)]
    one_series = by_year(analysis.revenue_growth_global(d, t["income_statements"]), "revenue_growth_percent")
    assert one_series == {"2021": -50.0, "2022": 200.0}


def test_zero_null_and_negative_bases(spark):
    d, t = store(spark, [record("z1.pdf", "Z", "2020", revenue=0.0, net_income=1.0),
                         record("z2.pdf", "Z", "2021", revenue=10.0, net_income=1.0)])
    assert by_year(analysis.revenue_growth(d, t["income_statements"]), "revenue_growth_percent") == {"2021": None}
    assert by_year(analysis.net_margin(d, t["income_statements"]), "net_margin_percent")["2020"] is None

    d, t = store(spark, [record("n1.pdf", "N", "2020", revenue=10.0), record("n2.pdf", "N", "2021"),
                         record("n3.pdf", "N", "2022", revenue=30.0)])
    assert by_year(analysis.revenue_growth(d, t["income_statements"]), "revenue_growth_percent") == {"2021": None}

    d, t = store(spark, [record("m1.pdf", "M", "2020", revenue=-100.0), record("m2.pdf", "M", "2021", revenue=-50.0)])
    assert by_year(analysis.revenue_growth(d, t["income_statements"]), "revenue_growth_percent") == {"2021": -50.0}


def test_null_previous_liabilities_keeps_row(spark):
    d, t = store(spark, [record("l1.pdf", "L", "2020", total_assets=10.0),
                         record("l2.pdf", "L", "2021", total_assets=20.0, total_liabilities=5.0)])
    rows = analysis.assets_liabilities_change(d, t["balance_sheets"]).collect()
    assert [(r.assets_change_percent, r.liabilities_change_percent) for r in rows] == [(100.0, None)]


def test_repeated_company_year_both_kept_in_id_order(spark):
    d, t = store(spark, [record("r1.pdf", "R", "2020", revenue=10.0), record("r2.pdf", "R", "2020", revenue=20.0)])
    rows = analysis.previous_period(d, t["income_statements"]).orderBy("document_id").collect()
    revenue = {r.document_id: r.revenue for r in t["income_statements"].collect()}
    assert len(rows) == 2
    assert rows[0].prev_revenue is None
    assert rows[1].prev_revenue == revenue[rows[0].document_id]
    assert rows[1].prev_fiscal_year == "2020"


def test_stand_in_included_in_one_series(spark):
    d, t = store(spark, GOLDEN + [STAND_IN])
    inc, bal, cf = t["income_statements"], t["balance_sheets"], t["cash_flows"]
    assert by_year(analysis.revenue_growth_global(d, inc), "revenue_growth_percent")["2023"] == -100.0
    assert by_year(analysis.assets_liabilities_change_global(d, bal), "assets_change_percent")["2023"] == -100.0
    assert by_year(analysis.net_margin(d, inc), "net_margin_percent")["2023"] is None
    assert by_year(analysis.liquidity_indicator(d, bal), "liquidity_ratio_percent")["2023"] is None
    assert by_year(analysis.operating_cash_flow_trend(d, inc, cf), "ocf_to_revenue_percent")["2023"] is None
    assert [tuple(r) for r in analysis.summary_statistics(d, inc, cf).collect()] == [(258.66, 62.97, 76.72)]


def test_empty_store(spark):
    d, t = store(spark, [])
    inc, bal, cf = t["income_statements"], t["balance_sheets"], t["cash_flows"]
    assert analysis.revenue_growth(d, inc).count() == 0
    assert analysis.net_margin(d, inc).count() == 0
    assert analysis.assets_liabilities_change(d, bal).count() == 0
    assert analysis.operating_cash_flow_trend(d, inc, cf).count() == 0
    assert analysis.liquidity_indicator(d, bal).count() == 0
    assert [tuple(r) for r in analysis.summary_statistics(d, inc, cf).collect()] == [(None, None, None)]


def test_adding_a_company_leaves_others_unchanged(spark):
    d, t = store(spark, GOLDEN)
    before = sorted(tuple(r) for r in analysis.revenue_growth(d, t["income_statements"]).collect())
    d2, t2 = store(spark, GOLDEN + [record("x1.pdf", "Other", "2021", revenue=5.0),
                                    record("x2.pdf", "Other", "2022", revenue=6.0)])
    after = analysis.revenue_growth(d2, t2["income_statements"]).where("company_name = 'Apple Inc.'")
    assert sorted(tuple(r) for r in after.collect()) == before
