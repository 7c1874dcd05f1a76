"""Find benchmark items inside documents, up to a share of changed words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import slices, words_of

# An item may differ from the passage by this share of its words: inserted, left out or replaced.
ERROR_RATE = 0.15
# Documents are not dropped for items under this many words, which ordinary language holds as well.
MIN_WORDS = 5
# Items searched in one pass over the documents; more items take more passes.
BLOCK_ITEMS = 20_000
FOUND = "id long, item_id long, edits long, item_words long"
_FILTER = np.uint64((1 << 22) - 1)


def pieces_of(size: int) -> list[tuple[int, int]]:
    """Cut ``size`` words into one piece more than the allowed errors, so that one piece stays whole."""
    parts = int(size * ERROR_RATE) + 1
    cuts = [size * i // parts for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def edit_distance_within(pattern: list[int], text: list[int]) -> int:
    """Smallest number of word edits between ``pattern`` and any stretch of ``text``.

    Myers' bit-parallel dynamic programme: one bit per pattern word holds the
    difference between neighbouring rows of the table, and each text word
    updates the whole column with a few integer operations.
    """
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        places[word] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    best = score
    for word in text:
        equal = places.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = (down | ~(diagonal | up)) & full, up & diagonal
        score += bool(right_up & last) - bool(right_down & last)
        best = min(best, score)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = (right_down | ~(diagonal | right_up)) & full, right_up & diagonal
    return best


def _searcher(ids: list[int], texts: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that finds the given items in batches of documents."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = words_of(pa.array(texts, pa.string()))
        piece_at = defaultdict(list)
        for item in range(len(ids)):
            size = int(items.first[item + 1] - items.first[item])
            for start, end in pieces_of(size) if size else ():
                piece_at[end - start].append((int(items.first[item]) + start, item, start))
        tables = []
        for size, found in sorted(piece_at.items()):
            where = np.array(found, np.int64)
            value = items.runs(size)[0][where[:, 0]]
            order = np.argsort(value, kind="stable")
            likely = np.zeros(int(_FILTER) + 1, bool)
            likely[value & _FILTER] = True
            tables.append((size, value[order], where[order], likely))
        patterns = [items.hashes[items.first[i] : items.first[i + 1]].tolist() for i in range(len(ids))]

        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            starts = set()
            for size, value, where, likely in tables:
                run, whole = words.runs(size)
                at = np.flatnonzero(whole & likely[run & _FILTER])
                low, high = np.searchsorted(value, run[at], "left"), np.searchsorted(value, run[at], "right")
                for place, a, b in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                    starts.update((int(words.row[place]), item, place - offset) for _, item, offset in where[a:b].tolist())
            best: dict[tuple[int, int], int] = {}
            reached: dict[tuple[int, int], int] = {}
            for row, item, start in sorted(starts):
                pattern = patterns[item]
                spare = int(len(pattern) * ERROR_RATE)
                # A passage without its first words may seem to start before the text, even below zero.
                if (row, item) in reached and start <= reached[row, item] or best.get((row, item)) == 0:
                    continue
                low = max(start - spare, int(words.first[row]))
                # Starts up to `spare` words on mean the same passage: look at their stretch as well.
                high = min(start + len(pattern) + 2 * spare, int(words.first[row + 1]))
                reached[row, item] = start + spare
                edits = edit_distance_within(pattern, words.hashes[low:high].tolist())
                if edits <= spare:
                    best[row, item] = min(edits, best.get((row, item), edits))
            doc_ids = batch.column("id")
            yield pa.record_batch({
                "id": doc_ids.take(pa.array([row for row, _ in best], pa.int64())),
                "item_id": pa.array([ids[item] for _, item in best], pa.int64()),
                "edits": pa.array(list(best.values()), pa.int64()),
                "item_words": pa.array([len(patterns[item]) for _, item in best], pa.int64()),
            })

    return search


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(<id_col>, item_id, edits, item_words)`` for each benchmark item that a document contains.

    A document contains an item when some stretch of its words is at most 15% of
    the item's words away in word edits (``edits``, the fewest). Case and
    punctuation don't count. Each item is cut into one piece more than the edits
    it may have, so a passage within the budget holds some piece unchanged;
    hits of whole pieces are found by hash, and only these are compared.

    Documents are read once for every 20,000 items and are not shuffled. Items
    under seven words may have no edits. Null texts and those without words are not searched for. Repeated rows of one
    document or item give one result row; rows with a null id give none.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    found = spark.createDataFrame([], FOUND)
    block: list = []

    def searched() -> DataFrame:
        task = _searcher([r["item_id"] for r in block], [r["text"] for r in block])
        return found.unionByName(texts.mapInArrow(task, FOUND))

    for item in items.distinct().toLocalIterator():
        block.append(item)
        if len(block) == BLOCK_ITEMS:
            found, block = searched(), []
    if block:
        found = searched()
    return found.groupBy(F.col("id").alias(id_col), "item_id").agg(
        F.min("edits").alias("edits"), F.max("item_words").alias("item_words")
    )


def drop_leaking(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove the documents that contain a benchmark item of five words or more. Rows with a null id stay."""
    leaks = benchmark_leaks(docs, benchmark, id_col, text_col).where(F.col("item_words") >= MIN_WORDS)
    return docs.join(leaks.select(id_col).distinct(), id_col, "left_anti")
