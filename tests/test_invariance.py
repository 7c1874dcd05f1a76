"""Results do not depend on input order or on the number of partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import analysis, replies
from ledgerlake.sources import read_store, read_table


def shuffled(df, n):
    return df.repartition(n).orderBy(F.rand(seed=n))


@pytest.mark.parametrize("n", [1, 7])
def test_report_metrics_invariant(spark, sf001, n):
    t = read_store(spark, sf001)
    d, inc, bal, cf = t["filing_documents"], t["income_statements"], t["balance_sheets"], t["cash_flows"]
    base = {
        "growth": sorted(map(tuple, analysis.revenue_growth(d, inc).collect()), key=repr),
        "change": sorted(map(tuple, analysis.assets_liabilities_change_global(d, bal).collect()), key=repr),
        "summary": analysis.summary_statistics(d, inc, cf).collect(),
    }
    d2, inc2, bal2, cf2 = (shuffled(x, n) for x in (d, inc, bal, cf))
    assert sorted(map(tuple, analysis.revenue_growth(d2, inc2).collect()), key=repr) == base["growth"]
    assert sorted(map(tuple, analysis.assets_liabilities_change_global(d2, bal2).collect()), key=repr) == base["change"]
    assert analysis.summary_statistics(d2, inc2, cf2).collect() == base["summary"]


def test_reply_records_invariant(spark, sf001):
    msgs = read_table(spark, sf001, "assistant_replies")
    base = sorted(map(tuple, replies.file_records(msgs).drop("reasons").collect()), key=repr)
    again = sorted(map(tuple, replies.file_records(shuffled(msgs, 5)).drop("reasons").collect()), key=repr)
    assert again == base
