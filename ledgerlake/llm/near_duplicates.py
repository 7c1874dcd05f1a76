"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.words import Words, mix, slices, words_of
from ledgerlake.operators.components import connected_components
from ledgerlake.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 20 bands of 4 values miss a pair of similarity 0.8 about once in 38,000 times.
BANDS, BAND_ROWS = 20, 4
# Bands that compare their texts with the same one; each text is compared with up to four at first.
HUB_BANDS = 5
# Leftover texts of a bucket are compared block by block; a block weighs about this much, and a text its
# words plus a fixed part, so that a block holds at most about 1,000 texts and a million words.
BLOCK_WEIGHT, TEXT_WEIGHT = 1 << 20, 1 << 10
# Cells of the table of texts and shingles that a comparison fills at once.
CELLS = 1 << 22


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``(row, shingle)`` for every distinct shingle of a row; a row under five words is one shingle."""
    value, whole = words.runs(SHINGLE_WORDS)
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    for r in short:
        at = slice(words.first[r], words.first[r + 1])
        value[at.start] = mix(mix(words.hashes[at] + np.arange(sizes[r], dtype=np.uint64)).sum(keepdims=True))[0]
        whole[at.start] = True
    # One sort key holds the row (20 bits: a slice has fewer rows) and 44 bits of the hash.
    key = (words.row[whole].astype(np.uint64) << np.uint64(44)) | (value[whole] >> np.uint64(20))
    key = np.unique(key)
    return (key >> np.uint64(44)).astype(np.int64), key & np.uint64((1 << 44) - 1)


def signatures(row: np.ndarray, element: np.ndarray, weight: np.ndarray, rows: int, size: int) -> np.ndarray:
    """ProbMinHash signature of each row: two rows agree in a place with their probability Jaccard similarity.

    Every element is a Poisson process with its weight as rate; each arrival
    falls on a random place, and a place keeps the element that arrives first.
    An element stops once its next arrival is later than all places of its row
    hold, so most elements need one or two arrivals.
    """
    first = np.full(rows * size, np.inf)
    held = np.zeros(rows * size, np.uint64)
    time = np.zeros(len(row))
    turn = 0
    while len(row):
        turn += 1
        draw = mix(element + np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        place = row * size + (mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        held[place[won]] = element[won]
        going = time < first.reshape(rows, size).max(axis=1)[row]
        row, element, weight, time = row[going], element[going], weight[going], time[going]
    return held.reshape(rows, size)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = words_of(batch.column("text"))
        rows = batch.num_rows
        row, element = shingles(words)
        # All weights are one, as links compare sets: a line may come once in one copy and often in another.
        held = signatures(row, element, np.ones(len(row)), rows, BANDS * BAND_ROWS)
        steps = np.arange(BANDS * BAND_ROWS, dtype=np.uint64)
        bands = mix(mix(held + steps * np.uint64(0x9E3779B97F4A7C15)).reshape(rows, BANDS, BAND_ROWS).sum(axis=2))
        place = (np.arange(len(words.row)) - words.first[words.row]).astype(np.uint64)
        content = []
        for salt in (1, 2):
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes + mix(place + np.uint64(salt << 40))))])
            content.append(total[words.first[1:]] - total[words.first[:-1]])
        sizes = np.diff(words.first)
        yield pa.record_batch({
            "id": batch.column("id"),
            "words": pa.array(sizes, pa.int64()),
            "content_a": pa.array(content[0].view(np.int64)),
            "content_b": pa.array(content[1].view(np.int64)),
            "bands": pa.ListArray.from_arrays(
                pa.array(np.arange(rows + 1) * BANDS, pa.int32()), pa.array(bands.ravel().view(np.int64))
            ),
        })


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        row, element = shingles(words_of(batch.column("text")))
        ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
        yield pa.record_batch({
            "id": batch.column("id"),
            # 32 bits are plenty to compare the shingles of two texts.
            "shingles": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(element.astype(np.uint32).view(np.int32))),
        })


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose shingle sets have the wanted Jaccard similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .where(shared >= SIMILARITY * (F.size("_a") + F.size("_b") - shared))
        .select("a", "b")
    )


def _links_of_blocks(group: pa.Table) -> pa.Table:
    """Links between the open texts of one block and the texts of another that are in other components."""
    is_open = group["is_open"].to_numpy()
    ids, component = group["head"].to_numpy(), group["component"].to_numpy()
    sizes = pc.list_value_length(group["shingles"]).to_numpy()
    row = np.repeat(np.arange(len(ids)), sizes)
    _, element, count = np.unique(pc.list_flatten(group["shingles"]).to_numpy(), return_inverse=True, return_counts=True)
    # Shingles of one text only are shared by no two.
    common = count[element] > 1
    row, element = row[common], (np.cumsum(count > 1) - 1)[element[common]]
    order = np.argsort(element, kind="stable")
    row, element = row[order], element[order]
    shared = np.zeros((is_open.sum(), (~is_open).sum()), np.float32)
    width = max(1, CELLS // len(ids))
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        part = slice(*np.searchsorted(element, [start, start + width]))
        holds = np.zeros((len(ids), width), np.float32)
        holds[row[part], element[part] - start] = 1
        shared += holds[is_open] @ holds[~is_open].T
    either = sizes[is_open][:, None] + sizes[~is_open][None, :] - shared
    apart = component[is_open][:, None] != component[~is_open][None, :]
    left, right = np.nonzero((shared >= SIMILARITY * either) & apart)
    return pa.table({"a": ids[is_open][left], "b": ids[~is_open][right]})


def _leftover_links(labelled: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of the texts outside their hub's component with all texts of their bucket.

    Both sides are dealt to blocks of bounded size, and every pair of blocks is
    compared in one step, so a bucket costs rows in proportion to its blocks,
    not to its pairs, and only links come out.
    """
    is_open = F.col("component") != F.col("hub_component")
    weight = F.col("words") + TEXT_WEIGHT
    blocks = labelled.groupBy("band", "value").agg(
        F.ceil(F.sum(F.when(is_open, weight)) / BLOCK_WEIGHT).alias("open_blocks"),
        F.ceil(F.sum(weight) / BLOCK_WEIGHT).alias("all_blocks"),
    ).where("open_blocks > 0")

    def places(own: str, other: str, opens: bool) -> Column:
        """The text's own block against each block of the other side."""
        mine = F.pmod(F.xxhash64("head"), F.col(own))
        return F.transform(F.sequence(F.lit(1).cast("long"), F.col(other)), lambda i: F.struct(
            (mine if opens else i - 1).alias("open_block"), (i - 1 if opens else mine).alias("block"), F.lit(opens).alias("is_open")
        ))

    as_member = places("all_blocks", "open_blocks", False)
    dealt = labelled.where("head != hub").join(blocks, ["band", "value"]).select(
        "band", "value", "head", "component",
        F.inline(F.when(is_open, F.concat(as_member, places("open_blocks", "all_blocks", True))).otherwise(as_member)),
    )
    return (
        dealt.join(sets.withColumnRenamed("id", "head"), "head")
        .groupBy("band", "value", "open_block", "block").applyInArrow(_links_of_blocks, "a long, b long").distinct()
    )


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, class_id)`` for every document id; equal ``class_id`` means linked by near duplicates.

    Two texts are linked when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; classes are the connected components of the links,
    named by their smallest id. Texts with the same words count as one text from
    the start, so thousands of copies cost one comparison. In each band bucket
    every text is first compared with one of them, its hub. Texts that this
    leaves outside the hub's component are then compared with all members of the
    bucket in other components, block by block, so no candidate pair that could
    still join two classes is skipped, and a large group of near copies doesn't
    become all its pairs.

    Null, empty and wordless texts are alone in their class. An id with several
    texts is in the class of the one that has the smallest id among its copies.
    Rows with a null id are left out, other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    marks = cut_lineage(texts.mapInArrow(
        _fingerprints, "id long, words long, content_a long, content_b long, bands array<long>"
    ))
    worded = marks.where("words > 0")
    heads = worded.groupBy("content_a", "content_b").agg(F.min("id").alias("head"), F.first("bands").alias("bands"), F.first("words").alias("words"))
    heads = cut_lineage(heads)
    members = worded.join(heads.select("content_a", "content_b", "head"), ["content_a", "content_b"]).select("id", "head")
    buckets = heads.select("head", "words", F.posexplode("bands").alias("band", "value"))
    turn = F.xxhash64("head", F.floor(F.col("band") / HUB_BANDS))
    hubs = buckets.groupBy("band", "value").agg(F.min_by("head", turn).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = cut_lineage(buckets.join(hubs, ["band", "value"]).select("band", "value", "head", "words", "hub", "n"))

    wanted = shared.select(F.col("head").alias("id")).distinct()
    sets = cut_lineage(
        texts.join(wanted, "id", "left_semi").mapInArrow(_shingle_sets, "id long, shingles array<int>")
        .dropDuplicates(["id"])
    )
    stars = shared.where("head != hub").select(F.greatest("head", "hub").alias("a"), F.least("head", "hub").alias("b")).distinct()
    links = cut_lineage(_verified(stars, sets))

    found = connected_components(links, "a", "b")
    found = cut_lineage(found.withColumnRenamed("node", "head"))
    # Written once: the links below read it twice, and each reading would repeat its joins.
    labelled = cut_lineage(
        shared.where("n > 2").join(found, "head", "left")
        .join(found.select(F.col("head").alias("hub"), F.col("component").alias("hub_component")), "hub", "left")
        .select("band", "value", "head", "words", "hub", F.coalesce("component", "head").alias("component"),
                F.coalesce("hub_component", "hub").alias("hub_component"))
    )
    # Components already found stand for their links.
    known = found.select(F.col("head").alias("a"), F.col("component").alias("b"))
    classes = connected_components(known.unionByName(_leftover_links(labelled, sets)), "a", "b")
    return (
        marks.where("words = 0").select("id", F.col("id").alias("head")).unionByName(members)
        .groupBy("id").agg(F.min("head").alias("head"))
        .join(classes.withColumnRenamed("node", "head"), "head", "left")
        .select(F.col("id").alias(id_col), F.coalesce("component", "head").alias("class_id"))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each near-duplicate class: that of its smallest id.

    Of several rows with this id the one with the smallest text stays. Rows with
    a null id are all kept.
    """
    classes = near_duplicate_classes(docs, id_col, text_col).select(F.col(id_col).alias("_id"), "class_id")
    heads = classes.where("_id = class_id").select("_id")
    first = F.row_number().over(Window.partitionBy("_id").orderBy(text_col))
    kept = docs.join(heads, docs[id_col].cast("long") == heads["_id"]).withColumn("_n", first).where("_n = 1")
    return kept.select(*docs.columns).unionByName(docs.where(F.col(id_col).isNull()))
