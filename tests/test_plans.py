"""Physical plans: pruned scans, no single-partition row windows, no Python in the store queries."""

from __future__ import annotations

import re

import pytest

from ledgerlake import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "revenue_growth", "revenue_growth_global", "assets_liabilities_change", "assets_liabilities_change_global",
    "previous_period", "annual_metrics_wide",
])
def test_only_range_ends_meet_in_one_partition(spark, sf001, name):
    """A step that gathers rows in one task takes one row for each range: the aggregate by range lies right below it."""
    lines = plan(getattr(jobs, name)(spark, sf001)).splitlines()
    gathered = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    assert gathered
    assert all(re.search(r"Aggregate\(keys?=\[_range#\d+\]", lines[i + 1]) for i in gathered)


@pytest.mark.parametrize("name", [
    "join_income", "net_margin", "revenue_growth", "revenue_growth_global", "summary_statistics",
    "operating_cash_flow_trend", "liquidity_indicator", "top_growth_companies", "statement_row_counts",
    "parse_records", "numeric_facts", "statements_from_facts", "company_name_variants",
    "revenue_growth_by_name_key", "reply_batch_load", "financial_analysis_report",
])
def test_no_python_workers(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "MapInPandas" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(jobs.net_margin(spark, sf001))
    assert "ReadSchema: struct<id:bigint,document_id:bigint,revenue:double,net_income:double>" in text
    assert "operating_income" not in text


def test_top_k_limits_before_the_shuffle(spark, sf001):
    text = plan(jobs.top_growth_companies(spark, sf001))
    assert "WindowGroupLimit" in text


def test_small_files_are_not_sent_to_every_task(spark, sf001):
    """Well compressed statement tables may be far larger than their files, so their joins sort both sides."""
    for name in ("join_income", "join_balance", "join_income_cash_flow"):
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
