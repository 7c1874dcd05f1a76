"""Reply parsing, fallbacks and statuses on made-up threads and on the odd tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake import jobs
from ledgerlake.operators import replies
from tests.conftest import duck

TS = dt.datetime(2025, 1, 1)
GOOD = {
    "document_info": {"company_name": "Acme Corp.", "fiscal_year": "2020", "document_type": "10-K"},
    "income_statement": {"revenue": 10.5, "operating_income": 2, "net_income": 1},
    "balance_sheet": {"total_assets": 20, "total_liabilities": 5, "total_equity": 15},
    "cash_flow": {"operating_cash_flow": 3, "investing_cash_flow": -1, "financing_cash_flow": -1},
}


def variant(**changes) -> str:
    rec = json.loads(json.dumps(GOOD))
    for path, value in changes.items():
        section, _, key = path.partition("__")
        if key:
            if value is KeyError:
                del rec[section][key]
            else:
                rec[section][key] = value
        elif value is KeyError:
            del rec[section]
        else:
            rec[section] = value
    return json.dumps(rec)


# Extraction threads made up for the test: (file, [(seq, role, text)]).
THREADS = {
    "none.pdf": [(1, "user", "extract")],
    "empty.pdf": [(1, "user", "extract"), (2, "assistant", "")],
    "prose.pdf": [(2, "assistant", "I could not find a cash-flow statement.")],
    "fence.pdf": [(2, "assistant", "```json\n" + json.dumps(GOOD) + "\n```")],
    "trailing.pdf": [(2, "assistant", json.dumps(GOOD) + " thanks")],
    "two_values.pdf": [(2, "assistant", json.dumps(GOOD) + " {}")],
    "dup_key.pdf": [(2, "assistant", '{"a": 1, "a": 2}')],
    "broken_latest.pdf": [(2, "assistant", json.dumps(GOOD)), (3, "assistant", json.dumps(GOOD)[:30])],
    "draft_first.pdf": [(2, "assistant", "draft"), (3, "assistant", json.dumps(GOOD))],
    "list.pdf": [(2, "assistant", "[]")],
    "null.pdf": [(2, "assistant", "null")],
    "obj.pdf": [(2, "assistant", "{}")],
    "null_company.pdf": [(2, "assistant", variant(document_info__company_name=None))],
    "no_section.pdf": [(2, "assistant", variant(cash_flow=KeyError))],
    "no_key.pdf": [(2, "assistant", variant(income_statement__revenue=KeyError))],
    "null_metric.pdf": [(2, "assistant", variant(income_statement__revenue=None))],
    "numbers.pdf": [(2, "assistant", variant(document_info__fiscal_year=2020, income_statement__revenue="5"))],
    "commas.pdf": [(2, "assistant", variant(income_statement__revenue="274,515"))],
    "bool.pdf": [(2, "assistant", variant(income_statement__revenue=True))],
    "escapes.pdf": [(2, "assistant", '  ' + variant(document_info__company_name="Café & Co") + '\n')],
    "late_lower_seq.pdf": [(3, "assistant", json.dumps(GOOD)), (2, "assistant", "broken")],
    "trailing_word.pdf": [(2, "assistant", json.dumps(GOOD) + "\n\nHope this is useful")],
    "trailing_brace.pdf": [(2, "assistant", json.dumps(GOOD) + "}")],
    "number.pdf": [(2, "assistant", "12 13")],
    "string.pdf": [(2, "assistant", '"just text"')],
}

EXPECTED = {
    "none.pdf": "fallback", "empty.pdf": "fallback", "prose.pdf": "fallback", "fence.pdf": "fallback",
    "trailing.pdf": "fallback", "two_values.pdf": "fallback", "dup_key.pdf": "fallback",
    "broken_latest.pdf": "fallback", "draft_first.pdf": "ok", "list.pdf": "rejected", "null.pdf": "rejected",
    "obj.pdf": "rejected", "null_company.pdf": "rejected", "no_section.pdf": "rejected", "no_key.pdf": "rejected",
    "null_metric.pdf": "ok", "numbers.pdf": "ok", "commas.pdf": "rejected", "bool.pdf": "rejected",
    "escapes.pdf": "ok", "late_lower_seq.pdf": "ok", "trailing_word.pdf": "fallback",
    "trailing_brace.pdf": "fallback", "number.pdf": "fallback", "string.pdf": "rejected",
}


@pytest.fixture(scope="module")
def thread_messages(spark):
    rows = []
    for file_name, messages in THREADS.items():
        for n, (seq, role, text) in enumerate(messages):
            msg = (f"{file_name}-{n}", file_name, seq, role, text, TS + dt.timedelta(minutes=seq), TS)
            rows.append(msg)
            rows.append(msg)  # every message delivered twice
    return spark.createDataFrame(
        rows, "message_id string, file_name string, seq bigint, role string, text string, "
              "created_at timestamp, received_at timestamp")


def test_statuses(thread_messages):
    got = {r.file_name: r.status for r in replies.file_records(thread_messages).collect()}
    assert got == EXPECTED


def test_parsed_values_and_reasons(thread_messages):
    recs = {r.file_name: r for r in replies.file_records(thread_messages).collect()}
    assert recs["numbers.pdf"].fiscal_year == "2020" and recs["numbers.pdf"].revenue == 5.0
    assert recs["null_metric.pdf"].revenue is None and recs["null_metric.pdf"].net_income == 1.0
    assert recs["escapes.pdf"].company_name == "Café & Co"
    assert list(recs["commas.pdf"].reasons) == ["value:revenue"]
    assert list(recs["no_key.pdf"].reasons) == ["metric:revenue"]
    assert list(recs["no_section.pdf"].reasons) == ["section:cash_flow"]
    assert list(recs["list.pdf"].reasons) == ["not_object"]
    assert recs["no_section.pdf"].operating_cash_flow is None
    stand_in = recs["prose.pdf"]
    assert (stand_in.company_name, stand_in.fiscal_year, stand_in.document_type, stand_in.revenue) == (
        "Unknown", "2023", "10-K", 0.0)
    assert recs["prose.pdf"].is_fallback and not recs["commas.pdf"].is_fallback


def test_counts_add_up(thread_messages):
    recs = replies.file_records(thread_messages)
    counts = {r.status: r.files for r in replies.processing_status_counts(recs).collect()}
    assert sum(counts.values()) == len(THREADS)
    parsed = replies.parse_records(replies.latest_reply(thread_messages))
    valid = parsed.where("valid_json").count()
    v = replies.validate_records(parsed)
    assert v.where("accepted").count() + v.where("NOT accepted").count() == valid


# Plain-Python statement of the reply rules, for comparison on real tables.
_SECTIONS = {"income_statement": ("revenue", "operating_income", "net_income"),
             "balance_sheet": ("total_assets", "total_liabilities", "total_equity"),
             "cash_flow": ("operating_cash_flow", "investing_cash_flow", "financing_cash_flow")}
_HEADERS = ("company_name", "fiscal_year", "document_type")


def _no_dup(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_constant(_):
    raise ValueError("not JSON")


def brute_parse(text: str):
    try:
        value = json.loads(text.strip(), object_pairs_hook=_no_dup, parse_constant=_reject_constant)
    except ValueError:
        return False, {}, []
    if not isinstance(value, dict):
        return True, {}, ["not_object"]
    reasons, out = set(), {}
    info = value.get("document_info")
    if not isinstance(info, dict):
        reasons.add("section:document_info")
        info = {}
    for h in _HEADERS:
        x = info.get(h)
        if x is None or isinstance(x, bool) or not isinstance(x, (str, int, float)):
            reasons.add(f"header:{h}")
            out[h] = None
        else:
            out[h] = x if isinstance(x, str) else str(x)
    for section, metrics in _SECTIONS.items():
        sec = value.get(section)
        if not isinstance(sec, dict):
            reasons.add(f"section:{section}")
            out.update({m: None for m in metrics})
            continue
        for m in metrics:
            x = sec.get(m, KeyError)
            if x is KeyError:
                reasons.add(f"metric:{m}")
                out[m] = None
            elif x is None:
                out[m] = None
            elif isinstance(x, bool) or not isinstance(x, (int, float, str)):
                reasons.add(f"value:{m}")
                out[m] = None
            elif isinstance(x, str):
                if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", x.strip()):
                    out[m] = float(x.strip())
                else:
                    reasons.add(f"value:{m}")
                    out[m] = None
            else:
                out[m] = float(x)
    return True, out, sorted(reasons)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_parse_matches_plain_python(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    latest = {r[0]: r[4] for r in duck(folder).execute(replies.LATEST_REPLY_SQL).fetchall()}
    parsed = jobs.parse_records(spark, folder).collect()
    assert len(parsed) == len(latest)
    for r in parsed:
        valid, fields, reasons = brute_parse(latest[r.file_name])
        assert r.valid_json == valid, r.file_name
        assert list(r.reasons) == reasons, r.file_name
        for k, v in fields.items():
            assert getattr(r, k) == v, (r.file_name, k)


# Randomly generated replies, made up for the test.
_VALUE = st.one_of(
    st.none(), st.booleans(), st.integers(-10**6, 10**6),
    st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False),
    st.sampled_from(["5", " 12.5 ", "274,515", "-3", "abc", "", "1e3"]),
    st.lists(st.integers(0, 3), max_size=2),
)
_SECTION = st.dictionaries(st.sampled_from(["revenue", "net_income", "total_assets", "extra"]), _VALUE, max_size=4)
_HEADER = st.dictionaries(st.sampled_from(list(_HEADERS) + ["note"]),
                          st.one_of(st.none(), st.text(max_size=5), st.integers(1990, 2030), st.booleans()), max_size=4)
_RECORD = st.fixed_dictionaries({}, optional={
    "document_info": st.one_of(_HEADER, st.none(), st.integers()),
    "income_statement": st.one_of(_SECTION, st.none()),
    "balance_sheet": _SECTION,
    "cash_flow": st.one_of(_SECTION, st.text(max_size=3)),
})
_TEXT = st.one_of(
    st.builds(json.dumps, _RECORD),
    st.builds(lambda r: json.dumps(r, indent=2), _RECORD),
    st.builds(lambda r, tail: json.dumps(r) + tail, _RECORD, st.sampled_from([" ok", "}", "\n", " []", " "])),
    st.builds(lambda r: "```json\n" + json.dumps(r) + "\n```", _RECORD),
    st.builds(lambda r: json.dumps(r)[: max(1, len(json.dumps(r)) // 2)], _RECORD),
    st.sampled_from(["[]", "null", "{}", "12", '"x"', "", "prose"]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(_TEXT, min_size=1, max_size=40))
def test_parse_matches_plain_python_on_generated_replies(spark, texts):
    rows = [(f"f{i}.pdf", t) for i, t in enumerate(texts)]
    latest = spark.createDataFrame(rows, "file_name string, text string")
    for r in replies.parse_records(latest).collect():
        valid, fields, reasons = brute_parse(texts[int(r.file_name[1:-4])])
        assert r.valid_json == valid, r.file_name
        assert list(r.reasons) == reasons, (r.file_name, texts[int(r.file_name[1:-4])])
        for k, v in fields.items():
            assert getattr(r, k) == v, (r.file_name, k)


def test_escaped_structure_characters(spark):
    """Made-up replies: any character may be escaped, and nothing may follow the value."""
    escape = lambda text: "".join(f"\\u{ord(c):04x}" if c in ",:{}[]\"\\é" else c for c in text)
    names = ['Acme, Inc.', 'a{b}c', '[x]: "y"', 'back\\slash', 'Société', '}', '{"a": 1}']
    rows = []
    for i, name in enumerate(names):
        good = variant(document_info__company_name="@").replace("@", escape(name))
        assert json.loads(good)["document_info"]["company_name"] == name
        plain = variant(document_info__company_name=name)
        rows += [(f"good{i}", good, name), (f"plain{i}", plain, name)]
        rows += [(f"{end}{i}", good + end, None) for end in ("}", " ]", ",", " x", "{}", " 1", '""')]
    found = replies.parse_records(spark.createDataFrame(rows, "file_name string, text string, wanted string")).collect()
    wanted = {file_name: name for file_name, _, name in rows}
    for row in found:
        assert (row.valid_json, row.company_name) == (wanted[row.file_name] is not None, wanted[row.file_name]), row
