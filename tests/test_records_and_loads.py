"""Exported records to tables, the three batch loads, snapshots and reruns."""

from __future__ import annotations

import datetime as dt
import glob
import json

from ledgerlake import jobs
from ledgerlake.operators import records, statements
from tests.helpers import GOLDEN, record_frame

RUN_1 = dt.datetime(2025, 3, 1, 12, 0, 0)
RUN_2 = dt.datetime(2025, 3, 2, 12, 0, 0)


def test_tables_share_stable_keys(spark):
    recs = record_frame(spark, GOLDEN)
    t1 = records.build_tables(recs, RUN_1)
    t2 = records.build_tables(recs, RUN_2)
    ids = {name: sorted(r.id for r in df.collect()) for name, df in t1.items()}
    assert len(set(map(tuple, ids.values()))) == 1
    assert ids["filing_documents"] == sorted(r.id for r in t2["filing_documents"].collect())
    assert statements.orphan_statements(t1["filing_documents"], t1).count() == 0
    # Same key in another engine's terms: first 15 hex digits of MD5 as an integer.
    import hashlib

    expected = int(hashlib.md5(b"aapl-20200926.pdf").hexdigest()[:15], 16)
    assert expected in ids["filing_documents"]


def test_latest_export_status(spark, sf001):
    latest = jobs.latest_export_per_file(spark, sf001)
    counts = {r.status: r["count"] for r in latest.groupBy("status").count().collect()}
    assert set(counts) <= {"ok", "fallback", "rejected"}
    ok = latest.where("status = 'ok'").count()
    for name in ("build_documents", "build_income_statements", "build_balance_sheets", "build_cash_flows"):
        assert getattr(jobs, name)(spark, sf001).count() == ok
    assert jobs.statement_snapshots(spark, sf001).count() == 9 * ok


def test_report_gathers_every_section(spark, sf001):
    rep = jobs.financial_analysis_report(spark, sf001)
    got = {(r.section, r.metric): r["count"] for r in rep.groupBy("section", "metric").count().collect()}
    assert got[("revenue_growth", "revenue_growth_percent")] == jobs.revenue_growth(spark, sf001).count()
    assert got[("net_margin", "net_margin_percent")] == jobs.net_margin(spark, sf001).count()
    assert got[("summary_statistics", "avg_revenue_billions")] == 1
    assert len(got) == 10
    glob_rep = jobs.financial_analysis_report_global(spark, sf001)
    assert "company_name" not in glob_rep.columns
    assert glob_rep.where("section = 'revenue_growth'").count() == jobs.revenue_growth_global(spark, sf001).count()
