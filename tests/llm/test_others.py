"""Token counts, vectors, conversations and URLs against plain Python, on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np

from ledgerlake.llm import chat, nearest_vectors, token_counts, url_filter


def longest_match(word, pieces):
    count = at = 0
    while at < len(word):
        size = next((n for n in range(len(word) - at, 0, -1) if word[at : at + n] in pieces), 0)
        count += 1 if size else len(word[at].encode())
        at += size or 1
    return count


def test_automaton_equals_longest_match():
    rng = random.Random(1)
    for _ in range(2000):
        pieces = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 5))) for _ in range(rng.randint(1, 9))}
        word = "".join(rng.choice("abéz") for _ in range(rng.randint(0, 14)))
        assert token_counts.PieceCounter(sorted(pieces)).count(word) == longest_match(word, pieces), (pieces, word)


def test_token_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = set(token_counts.read_pieces(path))
    texts = [None, "", "  ", "the  cat\nsat", "日本 \U0001f600", "the" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.token_counts(docs).collect()}
    for i, text in enumerate(texts[:5]):
        assert found[i] == (len((text or "").split()), sum(longest_match("▁" + w, pieces) for w in (text or "").split()))
    assert found[5][0] == 1 and found[5][1] > 10_000


def test_nearest_vectors_recall_ties_and_odd_rows(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.5 * rng.normal(size=16)).tolist()) for i in range(4000)]
    rows += [(4000 + i, rows[0][1]) for i in range(30)]
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (9150, [1.0, None] * 8), (9200, [1.0]), (9250, [])]
    vectors = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    right = total = 0
    for q in range(0, 4030, 50):
        score = unit @ unit[q]
        score[q] = -2
        nearest = sorted(range(len(rows)), key=lambda i: (-round(score[i], 12), i))[:5]
        got = sorted((r.rank, r.vec_id) for r in found if r.query_id == q)
        assert [rank for rank, _ in got] == [1, 2, 3, 4, 5]
        right, total = right + len({v for _, v in got} & set(nearest)), total + 5
        if q in (0, 4000):
            assert [v for _, v in got] == nearest
    assert right >= 0.9 * total and len(found) == total
    assert nearest_vectors.nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_events_fold_into_final_messages(spark):
    # Made-up chat events.
    events = [
        (1, 1, 1, "start", "user", "Hel"), (1, 2, 1, "delta", None, "lo"), (1, 3, 2, "start", "assistant", "Hi"),
        (1, 5, 2, "delta", None, "!"), (1, 4, 2, "delta", None, " you"), (1, 6, 3, "start", "user", "gone"),
        (1, 7, 2, "regenerate", None, "Good"), (1, 8, 2, "delta", None, " day"), (1, 8, 2, "delta", None, " day"),
        (1, 9, 3, "start", "user", "kept"), (1, 10, 4, "start", "user", None), (1, 11, 1, "edit", None, "Hello there"),
        (2, 1, 1, "start", "user", "a"), (2, 2, 2, "start", "user", "gone"), (2, 3, 1, "regenerate", None, "b"),
        (2, 4, 2, "delta", None, " too late"), (2, 5, 2, "edit", None, "too late"),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    got = [(r.conv_id, r.message, r.role, r.text) for r in chat.final_messages(log).orderBy("conv_id", "message").collect()]
    assert got == [(1, 1, "user", "Hello there"), (1, 2, "assistant", "Good day"), (1, 3, "user", "kept"), (1, 4, "user", ""),
                   (2, 1, "user", "b")]


def test_rendered_conversations_read_back(spark):
    # Made-up turns full of control strings.
    rng = random.Random(2)
    bits = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "\\s>", "x", "\n", "|im_sep|>"]
    rows = [(c, t, rng.choice(["user", "assistant", None, "<s>"]), rng.choice([None, "".join(rng.choices(bits, k=9))]))
            for c in range(60) for t in range(4)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    rendered = chat.render(chat.final_messages(chat.events_of_turns(turns)))
    back = {r.conv_id: r for r in chat.read_back(rendered).collect()}
    for c in range(60):
        mine = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        assert [tuple(t) for t in back[c].turns] == mine
        assert back[c].learned == [text for role, text in mine if role == "assistant"]
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_url_verdicts(spark):
    urls = [
        None, "", "no-host/net/", "http://net", "HTTP://A.NET/x?y=/en/", "https://www.Example.net/en/1#a", "http://notexample.net/en/",
        "http://example.com/de/?q", "http://example.com/de", "http://x.org/fr/é", "http://org/fr/", "http://a.net?b/", "x://://en/",
    ] + [f"http://spam.example.org/p{i}/{i}" for i in range(40)] + [f"http://fine.example.org/p/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [(rows[i].host, rows[i].path) for i in (0, 2, 4, 9, 11, 12)] == [
        ("", ""), ("", ""), ("a.net", "/x"), ("x.org", "/fr/é"), ("a.net", ""), (":", "//en/")]
    assert [rows[i].rule for i in range(13)] == [
        None, None, None, None, "net/", "example.net/en/", "net/", "example.com/de/", None, "org/fr/", "org/fr/", None, None]
    assert [rows[i].verdict for i in (0, 4, 5, 7, 9)] == ["allow", "block", "allow", "block", "allow"]
    assert {rows[i].verdict for i in range(13, 53)} == {"block"} and {rows[i].verdict for i in range(53, 93)} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_blocked_section_leaves_many_siblings_alone(spark):
    """Whether a host has few sections or many, only the section with the bad label is blocked."""
    for sections in (5, 60):
        urls = [f"http://www.example.com/de/{i}" for i in range(30)]
        urls += [f"http://www.example.com/{'qrstuvwxyz'[i // 10]}{'qrstuvwxyz'[i % 10]}/{i}" for i in range(sections)]
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
        assert {verdicts[i] for i in range(30)} == {"block"}
        assert {verdicts[i] for i in range(30, len(urls))} == {"allow"}


def test_bad_section_below_many_levels(spark):
    # Made-up labels: one section at the fifth level is bad, its siblings are good or unlabelled.
    names = {"play": 1, "news": 0, "help": 0, "open": None}
    rows = [(f"http://fine.example.org/a/b/c/d/{name}/x/{'qrstuvwxyz'[i]}", bad) for name, bad in names.items() for i in range(10)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, bad int")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, label_col="bad").collect()}
    assert [verdicts[i] for i in range(40)] == ["block"] * 10 + ["allow"] * 30


def test_page_labels_find_the_bad_section_of_a_good_host(spark):
    # Made-up pages; the last one of each section has no HTML.
    bad, good = "<p>Poker, casino and JACKPOT</p>", "<p>The alphabets of a casino</p>"
    rows = [(f"http://fine.example.org/{name}/{i}", html if i < 12 else None)
            for name, html in (("play", bad), ("news", good), ("help", good)) for i in range(13)]
    rows += [(f"http://free-bets.example.com/a/{i}", None) for i in range(12)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    labelled = pages.withColumn("bad", url_filter.page_label())
    assert [r.bad for r in labelled.orderBy("page_id").collect()] == [1] * 12 + [None] + 2 * ([0] * 12 + [None]) + [1] * 12
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(labelled, label_col="bad").collect()}
    assert [verdicts[i] for i in range(len(rows))] == ["block"] * 13 + ["allow"] * 26 + ["block"] * 12
