"""Periodic runs against a search of all periods and places, on made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from ledgerlake.llm.periodic_runs import collapse_runs, find_runs, run_summary


def all_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period) and not any((start, length) == (s, n) for s, n, _ in found):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words):
    dropped = {i for start, length, period in all_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_those_of_all_periods(letters):
    rng = random.Random(letters)
    for _ in range(400):
        words = [rng.randrange(letters) for _ in range(rng.randrange(80))]
        if words and rng.random() < 0.6:
            at, period = rng.randrange(len(words)), rng.randrange(1, 15)
            words = [w if i < at else words[min(len(words) - 1, at + (i - at) % period)] for i, w in enumerate(words)]
        assert list(zip(*(x.tolist() for x in find_runs(np.array(words, np.uint64))))) == all_runs(words)


TEXTS = {
    1: None,
    2: "",
    3: " \t\n",
    4: "one two three",
    5: "no no no no no no",
    6: "a b A b a b A b\ta b A b  a b A b a b A b end",
    7: "x " * 5000 + "tail of\x00nul " * 40,
    8: "été là été là été là été là",
    9: "no no no no no",
}


def test_texts_with_and_without_runs(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS.items()] * 2, "doc_id long, text string, runs int")
    rows = collapse_runs(docs).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        words = [w for w in (TEXTS[row.doc_id] or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        assert [tuple(run) for run in row.runs] == all_runs(words), row.doc_id
        assert row.collapsed == collapsed(words)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_summary_names_the_run_that_repeats_most(spark):
    text = "q w " * 4 + "mid " + "z " * 8 + "mid " + "y " * 8
    row = run_summary(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 9, 8, 1, 8000)
    lines = "0,8,2\n9,8,1\n18,8,1\n"
    assert row[0].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"q w mid z mid y").hexdigest()
    assert row[1][1:6] == (0, None, None, None, None)
    assert row[1].runs_sha256 == row[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
