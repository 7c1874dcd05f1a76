"""The hidden Markov model against sums over all state paths, and its scores against plain counts."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import markov_states
from ledgerlake.llm.markov_states import Model, expected_counts, log_likelihood, score_texts

SCHEMA = "doc_id long, text string, held boolean, words string, block long"


def model(rng, states, symbols):
    def shares(*shape):
        x = rng.random(shape) + 0.1
        return x / x.sum(axis=-1, keepdims=True)

    return Model(shares(states), shares(states), shares(states, states), shares(states, symbols).T.copy())


def paths(symbols, start, m):
    for path in itertools.product(range(len(start)), repeat=len(symbols)):
        p = start[path[0]] * m.emits[symbols[0], path[0]]
        for a, b, x in zip(path, path[1:], symbols[1:]):
            p *= m.moves[a, b] * m.emits[x, b]
        yield path, p


def test_likelihood_and_expected_counts_equal_all_paths():
    rng = np.random.default_rng(3)
    m = model(rng, 3, 5)
    sizes = np.array([4, 1, 6, 4])
    symbols = rng.integers(0, 5, sizes.sum())
    first = np.cumsum(sizes) - sizes
    texts = [symbols[s : s + n].tolist() for s, n in zip(first, sizes)]
    assert np.allclose(log_likelihood(symbols, sizes, m), [math.log10(sum(p for _, p in paths(t, m.start, m))) for t in texts])

    opens = np.array([True, True, False, True])
    wanted = np.zeros((1 + 3 + 5, 3))
    for text, opening in zip(texts, opens):
        all_paths = list(paths(text, m.start if opening else m.usual, m))
        total = sum(p for _, p in all_paths)
        for path, p in all_paths:
            wanted[0, path[0]] += opening * p / total
            for a, b in zip(path, path[1:]):
                wanted[1 + a, b] += p / total
            for x, state in zip(text, path):
                wanted[4 + x, state] += p / total
    assert np.allclose(expected_counts(symbols, first, sizes, opens, m), wanted)


def two_kinds(rng, n):
    kinds = [[f"{k}{i}" for i in range(60)] for k in "ab"]
    return [" ".join(rng.choice(rng.choice(kinds) if i < 3 else kinds[i % 2]) for _ in range(rng.randrange(80))) for i in range(n)]


@pytest.mark.parametrize("class_bits", [markov_states.CLASS_BITS, 6])
def test_scores(spark, monkeypatch, class_bits):
    """With 6, most words share their rate with others. A single state gives the base score."""
    monkeypatch.setattr(markov_states, "CLASS_BITS", class_bits)
    monkeypatch.setattr(markov_states, "SHARD_WORDS", 50)
    monkeypatch.setattr(markov_states, "STRETCH", 7)
    texts = [None, "", " \t", "ONE one éé É", "\x00 unseen", *two_kinds(random.Random(5), 150)]
    rows = [(i, t, i % 10 == 4, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[3:9], SCHEMA).repartition(3)
    fold = {i: i + 32 for i in range(65, 91)}
    tokens = [(t or "").translate(fold).split() + [None] for t in texts]
    count = Counter(w for i, *_ in rows + rows[3:9] if i % 10 != 4 for w in tokens[i])
    total = sum(count.values())
    single = {r.doc_id: r for r in score_texts(docs, F.col("held"), states=1, iterations=2).collect()}
    found = score_texts(docs, F.col("held"), states=4)
    assert found.count() == len(rows) + 6
    better = 0
    for r in found.collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id % 10 == 4, len(own), sum(count[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base)
        assert single[r.doc_id].score == pytest.approx(base, rel=1e-3)
        better += r.held_out * (r.score - base)
    assert better > 20


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", True, "", 0), (2, None, True, "", 0)], SCHEMA)
    assert score_texts(docs.limit(0), F.col("held")).count() == 0
    for row in score_texts(docs, F.col("held")).collect():
        assert (row.n_known, row.train_tokens, row.held_out) == (0, 0, True)
        assert row.base_score == pytest.approx(0) and row.score <= 0


def test_more_text_of_the_same_kind_changes_no_rule(spark, monkeypatch):
    """Each word keeps its class, and so its own rates, when a long text without words is added."""
    seen = []
    monkeypatch.setattr(markov_states, "train", lambda texts, words, *_: seen.append(words) or markov_states.first_model(words, 2))
    texts = two_kinds(random.Random(5), 20)
    for more in ("", " " * 5_000_000):
        score_texts(spark.createDataFrame([(i, t, False, "", 0) for i, t in enumerate([*texts, more])], SCHEMA), F.col("held"))
    assert np.array_equal(seen[0].counts, seen[1].counts) and np.array_equal(seen[0].kinds, seen[1].kinds)
    assert np.count_nonzero(seen[0].counts) > 100
