"""Components of chains, hubs and odd links, against union-find."""

from __future__ import annotations

import random

from ledgerlake.operators import components
from ledgerlake.operators.quality import company_name_clusters


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_random_links_and_odd_rows(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(7, 7), (None, 3), (3, None), (9, 11), (11, 9)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == union_find(links)
    assert len(got) == len({r.node for r in got})


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_long_chain_of_names_is_one_cluster_in_few_rounds(spark, monkeypatch):
    # Made-up names: each ticker joins one name to the next.
    order = list(range(300))
    random.Random(3).shuffle(order)
    rows = []
    for i, (a, b) in enumerate(zip(order, order[1:])):
        ticker = "".join(chr(97 + int(d)) for d in f"{i:03d}")
        rows += [(f"{ticker}-20200101.pdf", (f"name {a:03d}",)), (f"{ticker}-20210101.pdf", (f"name {b:03d}",))]
    writes = []
    plain = components.cut_lineage
    monkeypatch.setattr(components, "cut_lineage", lambda df: writes.append(1) or plain(df))
    records = spark.createDataFrame(rows, "file_name string, document_info struct<company_name: string>")
    got = company_name_clusters(records).collect()
    assert len(got) == 300
    assert {(r.cluster, r.names_in_cluster) for r in got} == {("name 000", 300)}
    assert len(writes) < 20
