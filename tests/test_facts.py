"""Inline-XBRL extraction on a hand-written page and against a plain-Python parser."""

from __future__ import annotations

import duckdb
import pytest

from ledgerlake import jobs
from ledgerlake.operators import facts
from tests.brute_facts import clean, extract

PAGE = """<html><head><script>var x = "<ix:nonFraction name='fin:Revenue'>9</ix:nonFraction>";</script>
<style>.a{}</style></head><body><!-- <ix:nonFraction name="fin:Revenue">1</ix:nonFraction> -->
<ix:nonNumeric name="fin:Note">A &amp; <ix:nonNumeric name="fin:Inner"><b>B</b></ix:nonNumeric> C</ix:nonNumeric>
<ix:nonFraction name="fin:Revenue" unitRef="usd" decimals="-6" scale="6">1,234</ix:nonFraction>
<IX:NONFRACTION name="fin:NetIncome" UNITREF="usd" scale="3" sign="-"> 2,500 </IX:NONFRACTION>
<ix:nonFraction name="fin:Dropped">(5)</ix:nonFraction>
<ix:nonFraction>-3.5</ix:nonFraction>
<ix:nonNumeric name="fin:Empty"></ix:nonNumeric>
<ix:nonFraction name="fin:Odd" scale="x">1.234,56</ix:nonFraction>
<ix:nonFraction name="fin:Dash">&#8212;</ix:nonFraction>
</body></html>"""


@pytest.fixture(scope="module")
def page_facts(spark):
    pages = spark.createDataFrame([("f/a.htm", "a.htm", PAGE)], "path string, file_name string, html string")
    return facts.extract_facts(pages)


def test_numeric_facts(page_facts):
    rows = {r.fact_pos: r for r in facts.numeric_facts(page_facts).collect()}
    assert {p: (r.name, r.value_num, r.unit, r.decimals) for p, r in rows.items()} == {
        2: ("fin:Revenue", 1234.0, "usd", "-6"),
        3: ("fin:NetIncome", 2500.0, "usd", "Unknown"),
        5: ("Unknown", -3.5, "Unknown", "Unknown"),
        7: ("fin:Odd", 1.23456, "Unknown", "Unknown"),
    }
    assert rows[3].attrs["sign"] == "-"


def test_text_facts_nested_and_empty(page_facts):
    rows = {r.name: r.value_text for r in facts.text_facts(page_facts).collect()}
    assert rows == {"fin:Note": "A & B C", "fin:Inner": "B", "fin:Empty": ""}


def test_normalize_millions(page_facts):
    rows = {r.name: r for r in facts.normalize_millions(facts.numeric_facts(page_facts)).collect()}
    assert rows["fin:Revenue"].value_millions == 1234.0
    assert rows["fin:NetIncome"].value_millions == -2.5 and rows["fin:NetIncome"].negative
    assert abs(rows["Unknown"].value_millions - (-0.0000035)) < 1e-15
    assert rows["fin:Odd"].scale is None and rows["fin:Odd"].value_millions is None


def test_clean_numbers(page_facts):
    rows = {r.fact_pos: (r.raw_text, r.kept) for r in facts.clean_numbers(page_facts).collect()}
    assert rows[4] == ("(5)", False) and rows[8] == ("—", False) and rows[2] == ("1,234", True)


def test_empty_page_keeps_schema(spark):
    pages = spark.createDataFrame([("f/b.htm", "b.htm", "<p>no facts</p>")], "path string, file_name string, html string")
    out = facts.all_facts(facts.extract_facts(pages))
    assert out.count() == 0
    assert out.columns == list(facts.FACT_COLUMNS)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_plain_python_parser(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    got = {(r.path, r.fact_pos): (r.tag, r.name, r.value_num, r.value_text)
           for r in jobs.all_facts(spark, folder).collect()}
    expected = {}
    for path, page in duckdb.connect().execute(f"SELECT path, html FROM '{folder}/ixbrl_html.parquet'").fetchall():
        for f in extract(page):
            name = f["attrs"].get("name", "Unknown")
            if f["tag"] == "nonfraction":
                value = clean(f["text"])
                if value is not None:
                    expected[(path, f["fact_pos"])] = ("nonfraction", name, value, None)
            else:
                expected[(path, f["fact_pos"])] = ("nonnumeric", name, None, f["text"])
    assert got == expected


def test_records_from_facts_take_first_mapped_fact(spark, sf001):
    recs = jobs.statements_from_facts(spark, sf001)
    pages = duckdb.connect().execute(f"SELECT count(*) FROM '{sf001}/ixbrl_html.parquet'").fetchone()[0]
    assert recs.count() == pages
    cov = {r.field: r for r in jobs.field_coverage(spark, sf001).collect()}
    assert len(cov) == 12 and all(r.pages == pages for r in cov.values())
    conflicts = jobs.conflicting_facts(spark, sf001).collect()
    chosen = {r.path: r for r in recs.collect()}
    for c in conflicts:
        assert getattr(chosen[c.path], c.field) == c.chosen_value
        assert c.distinct_values >= 2


def _brute_records(folder: str) -> dict:
    con = duckdb.connect()
    fields_of: dict[str, set] = {}
    for name, field in con.execute(f"SELECT name, field FROM '{folder}/concept_map.parquet'").fetchall():
        fields_of.setdefault(name, set()).add(field)
    metrics = ("revenue", "operating_income", "net_income", "total_assets", "total_liabilities", "total_equity",
               "operating_cash_flow", "investing_cash_flow", "financing_cash_flow")
    headers = ("company_name", "fiscal_year", "document_type")
    out = {}
    for path, page in con.execute(f"SELECT path, html FROM '{folder}/ixbrl_html.parquet'").fetchall():
        rec = dict.fromkeys(metrics + headers)
        seen = set()
        mapped = 0
        for f in extract(page):
            name = f["attrs"].get("name", "Unknown")
            if f["tag"] == "nonfraction":
                value = clean(f["text"])
                if value is None:
                    continue
                raw_scale = f["attrs"].get("scale")
                scale = 0 if raw_scale is None else (int(raw_scale) if raw_scale.strip().lstrip("+-").isdigit() else None)
                millions = None if scale is None else value * 10.0 ** scale / 1e6
                if millions is not None and f["attrs"].get("sign") == "-":
                    millions = -millions
                candidate = (metrics, millions)
            else:
                candidate = (headers, f["text"])
            if name in fields_of:
                mapped += 1
            for field in fields_of.get(name, ()):
                if field in candidate[0] and field not in seen:
                    seen.add(field)
                    rec[field] = candidate[1]
        rec["mapped_facts"] = mapped
        out[path] = rec
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_records_match_plain_python(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    expected = _brute_records(folder)
    got = {r.path: r.asDict() for r in jobs.statements_from_facts(spark, folder).collect()}
    assert set(got) == set(expected)
    for path, rec in expected.items():
        for k, v in rec.items():
            g = got[path][k]
            if isinstance(v, float) and g is not None:
                assert abs(g - v) <= 1e-9 * max(1.0, abs(v)), (path, k, g, v)
            else:
                assert g == v, (path, k, g, v)


def test_attribute_quoting_styles(spark):
    # A made-up tag mixing quote styles, a bare value, an empty value and a repeated name.
    page = ('<ix:nonFraction name="fin:A" unitRef=\'usd\' decimals=-3 scale="" '
            'contextRef="c=1" NAME="fin:B">7</ix:nonFraction>')
    pages = spark.createDataFrame([("f/q.htm", "q.htm", page)], "path string, file_name string, html string")
    attrs = facts.extract_facts(pages).collect()[0].attrs
    assert attrs == {"name": "fin:B", "unitref": "usd", "decimals": "-3", "scale": "", "contextref": "c=1"}
    assert attrs == extract(page)[0]["attrs"]


# Randomly generated pages, made up for the test.
def _page_strategy():
    from hypothesis import strategies as st

    text = st.sampled_from(["", "a", " 1,234 ", "x &amp; y", "&#8212;", " 12 ", "(5)", "-3.5", "n/a"])
    tag = st.sampled_from(["ix:nonFraction", "ix:nonNumeric", "IX:NONFRACTION", "ix:nonnumeric"])
    attrs = st.sampled_from(['', ' name="fin:A"', " name='fin:B' scale=3", ' NAME="x" unitRef="usd" sign="-"'])

    def element(children):
        return st.builds(lambda t, a, kids: f"<{t}{a}>{''.join(kids)}</{t}>", tag, attrs, st.lists(children, max_size=3))

    node = st.recursive(
        st.one_of(
            text,
            st.builds(lambda t, a: f"<{t}{a}/>", tag, attrs),
            st.builds(lambda t: f"<!-- <ix:nonFraction name='c'>{t}</ix:nonFraction> -->", text),
            st.builds(lambda t: f"<script>var s = '<ix:nonNumeric>{t}</ix:nonNumeric>';</script>", text),
            st.just("<b>bold</b>"),
            st.just("</ix:nonNumeric>"),
            st.just("</IX:nonFraction>"),
            st.builds(lambda t, a: f"<{t}{a}>open ", tag, attrs),
        ),
        lambda children: st.one_of(element(children), st.builds(lambda k: "<p>" + "".join(k) + "</p>",
                                                                st.lists(children, max_size=3))),
        max_leaves=12,
    )
    return st.lists(node, min_size=1, max_size=6).map("".join)


def test_extractor_matches_plain_python_on_generated_pages(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(pages=st.lists(_page_strategy(), min_size=1, max_size=20))
    def check(pages):
        df = spark.createDataFrame([(f"p{i}", f"p{i}.htm", h) for i, h in enumerate(pages)],
                                   "path string, file_name string, html string")
        got = {(r.path, r.fact_pos): (r.tag, r.text, dict(r.attrs)) for r in facts.extract_facts(df).collect()}
        expected = {}
        for i, h in enumerate(pages):
            for f in extract(h):
                expected[(f"p{i}", f["fact_pos"])] = (f["tag"], f["text"], f["attrs"])
        assert got == expected, pages

    check()


def test_quoted_values_may_hold_a_closing_bracket(spark):
    """Made-up page whose attributes hold ">" and "/>", also in a fact that closes itself."""
    html = (
        '<ix:nonFraction format="a>b" name="x:R" scale="6" sign="-">5</ix:nonFraction>'
        "<ix:nonNumeric title='p>q' name=\"x:E\"/>after"
        '<ix:nonNumeric title="/>" name="x:T">text</ix:nonNumeric>'
    )
    page = spark.createDataFrame([("p", "f.htm", html)], "path string, file_name string, html string")
    rows = sorted(facts.fact_rows(facts.extract_facts(page)).collect(), key=lambda r: r.fact_pos)
    assert [(r.name, r.value_text, r.value_millions) for r in rows] == [("x:R", None, -5.0), ("x:E", "", None), ("x:T", "text", None)]
    assert rows[0].attrs == {"format": "a>b", "name": "x:R", "scale": "6", "sign": "-"}
