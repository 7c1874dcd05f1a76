"""Panel, record history, worklist and fact choices against plain Python over the sample tables."""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections import defaultdict

import duckdb
import pytest

from ledgerlake import jobs
from ledgerlake.schemas import HEADER_FIELDS, METRIC_FIELDS, SECTION_TABLES, SECTIONS
from tests.brute_facts import clean, extract
from tests.conftest import assert_same_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def table(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    found = con.execute(f"SELECT * FROM '{folder}/{name}.parquet'")
    names = [c[0] for c in found.description]
    return [
        {k: v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v for k, v in zip(names, row)} for row in found.fetchall()
    ]


def key(name):
    folded = unicodedata.normalize("NFKC", name).casefold().replace(".", "").replace(",", "")
    return " ".join(folded.split())


def flat(export):
    parts = [export["document_info"], *(export[s] for s in SECTIONS)]
    names = [HEADER_FIELDS, *SECTIONS.values()]
    return tuple((part or {}).get(n) for part, fields in zip(parts, names) for n in fields)


def values(rows):
    return [tuple(r) for r in rows]


def test_record_version_history(spark, folder):
    by_file = defaultdict(list)
    for export in table(folder, "extracted_records"):
        by_file[export["file_name"]].append((export["exported_at"], flat(export)))
    wanted = []
    for file_name, rows in by_file.items():
        runs = [list(run) for _, run in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[1])]
        ends = [run[0][0] for run in runs[1:]] + [None]
        wanted += [(file_name, i, run[0][0], end, len(run), *run[0][1]) for i, (run, end) in enumerate(zip(runs, ends), 1)]
    assert_same_rows(values(jobs.record_version_history(spark, folder).collect()), wanted, 0)


def brute_panel(folder):
    groups = defaultdict(list)
    for d in table(folder, "filing_documents"):
        year = re.fullmatch(r"(?:FY)?([0-9]{4})", d["fiscal_year"].strip())
        if year and tuple(d[h] for h in HEADER_FIELDS) != ("Unknown", "2023", "10-K"):
            groups[key(d["company_name"]), int(year[1])].append(d)
    rows = {name: defaultdict(list) for name in SECTION_TABLES.values()}
    for name, found in rows.items():
        for row in table(folder, name):
            found[row["document_id"]].append(row)
    panel = {}
    for group, docs in groups.items():
        out = [max(docs, key=lambda d: (d["created_at"], d["id"]))["company_name"], len(docs)]
        for section, name in SECTION_TABLES.items():
            latest = max((r for d in docs for r in rows[name][d["id"]]), key=lambda r: (r["created_at"], r["id"]), default={})
            out += [latest.get(m) for m in SECTIONS[section]]
        panel[group] = out
    return panel


def brute_facts(folder):
    """For each page its kept facts: position, name, text, millions and context."""
    for page in table(folder, "ixbrl_html"):
        facts = []
        for position, fact in enumerate(extract(page["html"])):
            attrs, millions = fact["attrs"], None
            if fact["tag"] == "nonfraction":
                value, scale = clean(fact["text"]), attrs.get("scale", "0").strip()
                if value is None:
                    continue
                if re.fullmatch("[-+]?[0-9]+", scale):
                    millions = value * 10.0 ** int(scale) / 1e6 * (-1 if attrs.get("sign") == "-" else 1)
            text = fact["text"] if fact["tag"] != "nonfraction" else None
            facts.append((position, attrs.get("name", "Unknown"), text, millions, attrs.get("contextref")))
        yield page, facts


def fields_of(folder):
    found = defaultdict(set)
    for row in table(folder, "concept_map"):
        found[row["name"]].add(row["field"])
    return found


def brute_prior(folder):
    mapping, pages = fields_of(folder), {}
    for page, facts in sorted(brute_facts(folder), key=lambda x: x[0]["path"]):
        pages[page["file_name"]] = facts
    for file_name, facts in pages.items():
        header, figures = {}, {}
        for _, name, text, millions, context in facts:
            for field in mapping[name]:
                if field in HEADER_FIELDS and text is not None:
                    header.setdefault(field, text)
                if field in METRIC_FIELDS and millions is not None and context == "c_prior":
                    figures.setdefault(field, millions)
        if header.get("company_name") is not None and re.fullmatch("[0-9]{4}", header.get("fiscal_year", "")):
            yield file_name, header["company_name"], int(header["fiscal_year"]) - 1, figures


def test_panel_restatements_and_backfill(spark, folder):
    panel = brute_panel(folder)
    assert_same_rows(values(jobs.company_year_panel(spark, folder).collect()), [(*k, *v) for k, v in panel.items()], 0)
    restated, added = [], {}
    for file_name, company, year, figures in sorted(brute_prior(folder)):
        stored = panel.get((key(company), year))
        if stored is None and figures:
            added[key(company), year] = (company, file_name, *(figures.get(m) for m in METRIC_FIELDS))
        for field, old in zip(METRIC_FIELDS, stored[2:] if stored else ()):
            if old is not None and field in figures and abs(old - figures[field]) > 1:
                restated.append((file_name, field, key(company), year, old, figures[field]))
    assert restated and added
    assert_same_rows(values(jobs.prior_year_restatements(spark, folder).collect()), restated, 1e-6)
    assert_same_rows(values(jobs.backfill_missing_years(spark, folder).collect()), [(*k, *v) for k, v in added.items()], 1e-6)


def test_stored_figure_sources(spark, folder):
    held = defaultdict(lambda: defaultdict(set))
    for export in table(folder, "extracted_records"):
        held[flat(export)][export["exported_at"]].add(export["file_name"])
    first = {name: {} for name in SECTION_TABLES.values()}
    for name in first:
        for row in sorted(table(folder, name), key=lambda r: (r["created_at"], r["id"])):
            first[name].setdefault(row["document_id"], row)
    wanted = []
    for d in table(folder, "filing_documents"):
        record = tuple(d[h] for h in HEADER_FIELDS) + tuple(
            first[name].get(d["id"], {}).get(m) for section, name in SECTION_TABLES.items() for m in SECTIONS[section]
        )
        runs = held.get(record, {})
        at = max((t for t in runs if t <= d["created_at"]), default=None)
        files = runs[at] if at else ()
        wanted.append((d["id"], at, len(files), min(files) if len(files) == 1 else None))
    assert any(row[1] for row in wanted)
    assert_same_rows(values(jobs.stored_figure_sources(spark, folder).collect()), wanted, 0)


def test_extraction_worklist(spark, folder):
    status = {r.file_name: r.status for r in jobs.processing_summary(spark, folder).collect()}
    answers = defaultdict(dict)
    for m in table(folder, "assistant_replies"):
        if m["role"] == "assistant":
            answers[m["file_name"]][m["message_id"]] = (m["seq"], m["created_at"], m["message_id"])
    wanted = []
    for f in jobs.latest_per_file(spark, folder).collect():
        latest = max(answers[f.file_name].values(), default=None)
        if not latest:
            reason = "no_reply"
        elif f.modification_time > latest[1]:
            reason = "changed"
        else:
            reason = status[f.file_name]
        if reason != "ok":
            wanted.append((f.file_name, f.path, reason, latest and latest[1], len(answers[f.file_name])))
    assert {row[2] for row in wanted} >= {"no_reply", "changed"}
    assert_same_rows(values(jobs.extraction_worklist(spark, folder).collect()), wanted)


def test_balance_identity_facts(spark, folder):
    mapping, wanted = fields_of(folder), []
    for page, facts in brute_facts(folder):
        sides = [
            [(millions, position) for position, name, _, millions, _ in facts if millions is not None and field in mapping[name]]
            for field in ("total_assets", "total_liabilities", "total_equity")
        ]
        best = min(
            ((round(abs(a[0] - b[0] - c[0]), 6), a[1], b[1], c[1], a[0], b[0], c[0]) for a, b, c in itertools.product(*sides)),
            default=(None,) * 7,
        )
        wanted.append((page["path"], page["file_name"], *best[4:], *best[1:4], best[0]))
    assert_same_rows(values(jobs.balance_identity_facts(spark, folder).collect()), wanted, 1e-6)


def test_concept_field_proposals(spark, folder):
    def stem(name):
        return re.sub(r"\.[^.]*$", "", name)

    accepted = {r.file_name for r in jobs.processing_summary(spark, folder).where("status = 'ok'").collect()}
    records = sorted(jobs.fallback_records(spark, folder).collect(), key=lambda r: r.file_name)
    replies = {stem(r.file_name): r for r in records if r.file_name in accepted}
    pages = {stem(p["file_name"]): facts for p, facts in sorted(brute_facts(folder), key=lambda x: x[0]["path"])}
    counts = defaultdict(lambda: [0, 0])
    for filing in pages.keys() & replies.keys():
        amounts = defaultdict(list)
        for _, name, _, millions, _ in pages[filing]:
            if millions is not None:
                amounts[name].append(millions)
        for (name, own), field in itertools.product(amounts.items(), METRIC_FIELDS):
            if (value := replies[filing][field]) is not None:
                counts[name, field][0] += 1
                counts[name, field][1] += any(abs(x - value) < 0.75 for x in own)
    found = {k: v for k, v in counts.items() if v[1]}
    best = {}
    for (name, field), (filings, support) in found.items():
        best[name] = min(best.get(name, (0, 0, "~")), (-support, filings, field))
    mapping = fields_of(folder)
    wanted = [
        (name, field, filings, support, support / filings, field in mapping[name], best[name][2] == field)
        for (name, field), (filings, support) in found.items()
    ]
    assert_same_rows(values(jobs.concept_field_proposals(spark, folder).collect()), wanted)
