"""Company-name keys, clusters and the store checks, against plain-Python versions."""

from __future__ import annotations

import re
import unicodedata

import duckdb

from ledgerlake import jobs
from ledgerlake.functions import name_key


def python_key(name: str) -> str:
    k = unicodedata.normalize("NFKC", name).casefold()
    k = k.replace(".", "").replace(",", "")
    return re.sub(r"\s+", " ", k).strip()


def test_name_key_laws(spark):
    names = ["Acme  Corp.", "ACME CORP", " acme corp, ", "Acme\u00a0Corp", "\uff26\uff4f\uff4f", "Stra\u00dfe", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = [r.k for r in df.select(name_key(df.n).alias("k")).collect()]
    assert keys[:4] == ["acme corp"] * 4
    assert keys[4:] == ["foo", "strasse", None]
    assert keys[:6] == [python_key(n) for n in names[:6]]


def test_company_name_variants(spark, sf001):
    names = duckdb.connect().execute(f"SELECT company_name FROM '{sf001}/filing_documents.parquet'").fetchall()
    groups: dict[str, dict[str, int]] = {}
    for (n,) in names:
        groups.setdefault(python_key(n), {}).setdefault(n, 0)
        groups[python_key(n)][n] += 1
    expected = {
        k: (len(v), sum(v.values()), sorted(v, key=lambda s: s.encode("utf-8")))
        for k, v in groups.items() if len(v) >= 2
    }
    got = {r.name_key: (r.spellings, r.documents, list(r.spelling_list))
           for r in jobs.company_name_variants(spark, sf001).collect()}
    assert got == expected


def test_revenue_growth_by_name_key(spark, sf001):
    rows = duckdb.connect().execute(
        f"SELECT i.id, i.document_id, d.company_name, d.fiscal_year, i.revenue "
        f"FROM '{sf001}/income_statements.parquet' i JOIN '{sf001}/filing_documents.parquet' d ON i.document_id = d.id"
    ).fetchall()
    series: dict[str, list] = {}
    for sid, did, name, year, revenue in rows:
        series.setdefault(python_key(name), []).append((year.encode("utf-8"), did, sid, revenue))
    expected = {}
    for key, items in series.items():
        items.sort()
        for prev, cur in zip(items, items[1:]):
            if prev[3] is None:
                continue
            pct = None
            if cur[3] is not None and prev[3] != 0:
                pct = round((cur[3] - prev[3]) / prev[3] * 100, 2)
            expected[cur[2]] = (key, pct)
    got = {r.statement_id: (r.name_key, r.revenue_growth_percent)
           for r in jobs.revenue_growth_by_name_key(spark, sf001).collect()}
    assert set(got) == set(expected)
    for sid, (key, pct) in expected.items():
        assert got[sid][0] == key
        assert (got[sid][1] is None) == (pct is None)
        if pct is not None:
            assert abs(got[sid][1] - pct) <= 0.011


def test_company_name_clusters(spark, sf001):
    rows = duckdb.connect().execute(
        f"SELECT file_name, document_info.company_name FROM '{sf001}/extracted_records.parquet'"
    ).fetchall()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    names = set()
    for file_name, name in rows:
        m = re.fullmatch(r"([a-z]+)-[0-9]{8}\.pdf", file_name)
        if name is None or name == "Unknown" or not m:
            continue
        names.add(name)
        a, b = find(("n", name)), find(("t", m.group(1)))
        if a != b:
            parent[a] = b
    comps: dict = {}
    for n in names:
        comps.setdefault(find(("n", n)), []).append(n)
    expected = {}
    for members in comps.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for n in members:
            expected[n] = (smallest, len(members))
    got = {r.company_name: (r.cluster, r.names_in_cluster) for r in jobs.company_name_clusters(spark, sf001).collect()}
    assert got == expected
