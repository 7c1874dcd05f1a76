"""Company views on hand-written rows and against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake import jobs
from ledgerlake.functions import decode_entities, strip_markup
from ledgerlake.operators import companies
from ledgerlake.operators.replies import parse_json_value
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from tests.helpers import record, store


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overview_equals_sql(spark, data_dir, folder):
    got = jobs.companies_overview(spark, f"{data_dir}/{folder}").collect()
    assert_same_rows(got, duck(f"{data_dir}/{folder}").execute(companies.COMPANIES_OVERVIEW_SQL).fetchall())


def test_growth_between_first_and_last_year(spark):
    rows = [
        record("a-1.pdf", "A", "2020", revenue=274515.0), record("a-2.pdf", "A", "2021"), record("a-3.pdf", "A", "2022", revenue=394328.0),
        record("b-1.pdf", "B", "2020", revenue=5.0), record("b-2.pdf", "B", "2021", revenue=0.0), record("b-3.pdf", "B", "FY2025", revenue=9.0),
        record("c-1.pdf", "C", "2020", revenue=0.0), record("c-2.pdf", "C", "2022", revenue=4.0), record("d-1.pdf", "D", "2020", revenue=1.0),
    ]
    documents, tables = store(spark, rows)
    got = companies.revenue_cagr_by_company(documents, tables["income_statements"]).orderBy("company_name").collect()
    assert [(r.company_name, r.years, r.cagr_percent) for r in got] == [("A", 2, 19.85), ("B", 1, -100.0), ("C", 2, None)]


def test_latency_counts_days_from_the_period_end(spark):
    # Made-up replies.
    at = dt.datetime(2024, 2, 1, 0, 10)
    names = ["abc-20231231.pdf", "a-b-20240301.PDF", "abc-20231331.pdf", "-20231231.pdf", "abc-20231231.pdf.part"]
    rows = [(str(i), n, 2, "assistant", "x", at, at) for i, n in enumerate(names)]
    messages = spark.createDataFrame(
        rows, "message_id string, file_name string, seq long, role string, text string, created_at timestamp, received_at timestamp")
    got = [(r.company, r.fiscal_year, r.latency_days) for r in companies.filing_latency(messages).orderBy("company").collect()]
    assert got == [("a-b", "2024", -29), ("abc", "2023", 32)]


def test_only_one_whole_string_is_a_json_string(spark):
    texts = ['"a"', '"a" "b"', '"Revenue" was not found in the "filing"', r'"a \" b"', '"a\nb"']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.ok for r in df.select("i", parse_json_value(F.col("t"))[1].alias("ok")).orderBy("i").collect()]
    assert got[:4] == [True, False, False, True]


def test_markup_and_entities_as_browsers_show_them(spark):
    texts = ["margin < 5 and <b>more</b> text", '<span title="p > q">body</span>', "a&#151;b &#x92; &amp; &#8212;", "<p title=it's>x</p>"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.t for r in df.select("i", decode_entities(strip_markup(F.col("t"))).alias("t")).orderBy("i").collect()]
    assert got == ["margin < 5 and more text", "body", "a\u2014b \u2019 & \u2014", "x"]
