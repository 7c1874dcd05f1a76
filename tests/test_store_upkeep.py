"""Repair, loads from several sources, similar names, revenue spans and sessions against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import tempfile
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from ledgerlake import jobs
from ledgerlake.operators import distribution
from ledgerlake.schemas import RECORD_FIELDS, SECTION_TABLES, SECTIONS
from ledgerlake.session import job_dir
from ledgerlake.sources import read_store
from ledgerlake.streaming import sessions
from tests.conftest import assert_same_rows
from tests.test_filings_over_time import key, table, values
from tests.test_streaming import split_into_files


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def edits(a, b, limit):
    """Edit distance of two texts, or None if it is above ``limit``."""
    if abs(len(a) - len(b)) > limit:
        return None
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        if min(row) > limit:
            return None
    return row[-1] if row[-1] <= limit else None


def similar_pairs(names):
    counts = Counter(key(n) for n in names if n is not None)
    found = []
    for a, b in combinations(sorted(counts), 2):
        distance = edits(a, b, max(len(a), len(b)) // 5)
        if distance is not None:
            found.append((a, b, distance, counts[a], counts[b]))
    return found


def test_similar_company_names(spark, folder):
    wanted = similar_pairs([d["company_name"] for d in table(folder, "filing_documents")])
    assert_same_rows(values(jobs.similar_company_names(spark, folder).collect()), wanted, 0)


def check_spans(got, by_year):
    spans = {(a, b) for a in by_year for b in by_year if a <= b}
    assert {(r.from_year, r.to_year) for r in got} == spans and len(got) == len(spans)
    for row in got:
        inside = sorted(v for year, found in by_year.items() if row.from_year <= year <= row.to_year for v in found)
        assert row.statements == len(inside)
        for value, q in ((row.p50_revenue, 50), (row.p90_revenue, 90), (row.p99_revenue, 99)):
            first, last = bisect_left(inside, value) + 1, bisect_right(inside, value)
            assert first <= last, "not a revenue of the span"
            rank = -(-q * len(inside) // 100)
            assert max(first - rank, rank - last, 0) <= 0.01 * len(inside)


def test_revenue_distribution_by_span(spark, folder):
    years = {d["id"]: d["fiscal_year"] for d in table(folder, "filing_documents")}
    by_year = defaultdict(list)
    for row in table(folder, "income_statements"):
        year = years.get(row["document_id"]) or ""
        if len(year) == 4 and year.isascii() and year.isdigit() and row["revenue"] is not None:
            by_year[int(year)].append(row["revenue"])
    check_spans(jobs.revenue_distribution_by_span(spark, folder).collect(), by_year)


def test_spans_of_many_statements(spark):
    by_year = {year: [float(i * i % 1_000_003) for i in range(year, year + 30_000 * (year - 2017))] for year in (2018, 2019, 2021)}
    flat = [(i, str(y), v) for i, (y, v) in enumerate((y, v) for y, found in by_year.items() for v in found)]
    rows = spark.createDataFrame(flat, "id bigint, fiscal_year string, revenue double")
    documents = rows.selectExpr("id", "'A' company_name", "fiscal_year", "'10-K' document_type")
    incomes = rows.selectExpr("id", "id document_id", "revenue", "revenue operating_income", "revenue net_income")
    yearly = distribution.yearly_revenue_summaries(documents, incomes)
    check_spans(distribution.revenue_distribution_by_span(yearly).collect(), by_year)


def rows_to_take_out(tables):
    names = list(SECTION_TABLES.values())
    rows_of = {name: defaultdict(list) for name in names}
    for name in names:
        for row in tables[name]:
            rows_of[name][row["document_id"]].append(row)
    faults = {}
    for d in tables["filing_documents"]:
        mine = {name: rows_of[name][d["id"]] for name in names}
        zero = all(r[m] == 0 for s, name in SECTION_TABLES.items() for r in mine[name] for m in SECTIONS[s])
        if not all(mine.values()):
            faults[d["id"]] = "incomplete"
        elif zero and (d["company_name"], d["fiscal_year"], d["document_type"]) == ("Unknown", "2023", "10-K"):
            faults[d["id"]] = "stand_in"
        else:
            faults[d["id"]] = None
    out = [("filing_documents", i, i, fault) for i, fault in faults.items() if fault]
    for name in names:
        for document, rows in rows_of[name].items():
            last = max(((r["created_at"], r["id"]) for r in rows), default=None)
            for r in rows:
                late = "superseded" if (r["created_at"], r["id"]) != last else None
                reason = (faults[document] or late) if document in faults else "orphan"
                if reason:
                    out.append((name, r["id"], document, reason))
    return out


def test_store_repair(spark, folder):
    stored = {name: table(folder, name) for name in ("filing_documents", *SECTION_TABLES.values())}
    got = jobs.store_repair(spark, folder)
    assert_same_rows(values(got.collect()), rows_to_take_out(stored), 0)
    repaired = f"{job_dir(spark, 'store_repair')}/store"
    assert jobs.orphan_statements(spark, repaired).isEmpty() and jobs.statement_row_counts(spark, repaired).isEmpty()
    taken = Counter(r.table_name for r in got.collect())
    for name, kept in read_store(spark, repaired).items():
        assert kept.count() + taken[name] == len(stored[name])


def test_best_source_load(spark, folder):
    sources = {
        "reply": jobs.processing_summary(spark, folder).select("file_name", "status").join(
            jobs.parse_records(spark, folder), "file_name"),
        "html": jobs.html_batch_load(spark, folder),
        "export": jobs.latest_export_per_file(spark, folder),
    }
    stems = {r["file_name"].rpartition(".")[0] if "." in r["file_name"] else r["file_name"]
             for name in ("assistant_replies", "ixbrl_html", "extracted_records") for r in table(folder, name)}
    wanted = {stem: (stem, *[None] * (2 + len(RECORD_FIELDS))) for stem in stems}
    for source in ("export", "html", "reply"):
        ok = sources[source].where("status = 'ok'").select("file_name", *RECORD_FIELDS).collect()
        for row in sorted(ok, key=lambda r: r.file_name):
            stem = row.file_name.rpartition(".")[0] if "." in row.file_name else row.file_name
            wanted[stem] = (stem, source, int(hashlib.md5(stem.encode()).hexdigest()[:15], 16), *row[1:])
    got = jobs.best_source_load(spark, folder)
    assert got.columns == ["stem", "source", "document_id", *RECORD_FIELDS]
    assert_same_rows(values(got.collect()), list(wanted.values()), 0)

    out = job_dir(spark, "best_source_load")
    filled = sum(row[1] is not None for row in wanted.values())
    assert {frame.count() for frame in read_store(spark, f"{out}/load/store").values()} == {filled}
    assert spark.read.json(f"{out}/load/export").count() == filled
    assert spark.read.parquet(f"{out}/load/without_record").count() == len(wanted) - filled
    assert not spark.read.parquet(f"{out}/report").isEmpty()


def sessions_of(messages):
    by_file = defaultdict(dict)
    for m in messages:
        by_file[m["file_name"]][m["message_id"]] = (m["created_at"], m["role"] == "assistant")
    out = []
    for file_name, found in by_file.items():
        runs = []
        for at, reply in sorted(found.values()):
            if not runs or at - runs[-1][-1][0] >= timedelta(minutes=1):
                runs.append([])
            runs[-1].append((at, reply))
        out += [(file_name, run[0][0], run[-1][0], len(run), sum(reply for _, reply in run)) for run in runs]
    return out


def test_reply_sessions(spark, folder):
    wanted = sessions_of(table(folder, "assistant_replies"))
    assert_same_rows(values(jobs.stream_reply_sessions(spark, folder).collect()), wanted, 0)


def test_reply_sessions_in_any_order_of_arrival(spark, sf001):
    wanted = sessions_of(table(sf001, "assistant_replies"))
    src = split_into_files(spark, sf001, "assistant_replies", "text", 4)
    out = tempfile.mkdtemp(prefix="ledgerlake-stream-out-")
    for _ in range(2):
        assert_same_rows(values(sessions.stream_reply_sessions(spark, src, out, files_per_batch=1).collect()), wanted, 0)


def test_late_message_joins_two_sessions(spark):
    # Made-up messages, 59.9 and exactly 60 seconds apart; the one at 59.9 arrives last.
    rows = [("a", "f", "user", "10:00:00"), ("b", "f", "assistant", "10:01:59.8"), ("d", "f", "user", "10:02:59.8"),
            ("c", "f", "assistant", "10:00:59.9")]
    frame = spark.createDataFrame(rows, "message_id string, file_name string, role string, at string").selectExpr(
        "*", "cast(concat('2025-01-01 ', at) as timestamp) created_at")

    def counts(*parts):
        minutes = sessions.active_minutes(frame.where(parts[0]))
        for part in parts[1:]:
            minutes = minutes.unionByName(sessions.active_minutes(frame.where(part)))
        found = sessions.sessions_of_minutes(minutes).orderBy("started_at").collect()
        return [(r.messages, r.replies) for r in found]

    assert counts("message_id != 'c'") == [(1, 0), (1, 1), (1, 0)]
    assert counts("message_id != 'c'", "message_id = 'c'") == [(3, 2), (1, 0)]
