"""Periodic runs: stretches of a text that say the same words over and over, and the text with each said once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import SPACED, byte_column, slices, words_of

# A run has at least this many words, and repeats its period at least this many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
# Words of the smallest blocks; they find the periods of one to four words.
SMALLEST_BLOCK = 4

RUNS_TYPE = "array<struct<start:long,length:long,period:long>>"


class WaveletTree:
    """Range successor over an array of different numbers from 0 on: one bit of all numbers for each level."""

    def __init__(self, values: np.ndarray):
        self.zeros = []
        self.bits = max(1, len(values).bit_length())
        for bit in reversed(range(self.bits)):
            low = values >> bit & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(low)]))
            values = np.concatenate([values[low], values[~low]])

    def successor(self, begin: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each query the smallest number from ``least`` on in ``values[begin:end]``, or -1."""
        lo, hi, smaller = begin, end, np.zeros(len(begin), np.int64)
        for level, zeros in enumerate(self.zeros):
            high = least >> (self.bits - 1 - level) & 1 == 1
            zeros_lo, zeros_hi = zeros[lo], zeros[hi]
            smaller += np.where(high, zeros_hi - zeros_lo, 0)
            lo = np.where(high, zeros[-1] + lo - zeros_lo, zeros_lo)
            hi = np.where(high, zeros[-1] + hi - zeros_hi, zeros_hi)
        found = smaller < end - begin
        lo, hi, rest = begin[found], end[found], smaller[found]
        value = np.zeros(len(lo), np.int64)
        for zeros in self.zeros:
            zeros_lo, zeros_hi = zeros[lo], zeros[hi]
            high = rest >= zeros_hi - zeros_lo
            rest = np.where(high, rest - (zeros_hi - zeros_lo), rest)
            lo = np.where(high, zeros[-1] + lo - zeros_lo, zeros_lo)
            hi = np.where(high, zeros[-1] + hi - zeros_hi, zeros_hi)
            value = value << 1 | high
        out = np.full(len(begin), -1)
        out[found] = value
        return out


class RepeatIndex:
    """Suffix array of a row of words by doubling, with the names of all repeated dyadic blocks.

    ``names[k][i]`` is the number of suffixes before those that begin like word
    ``i`` for ``2**k`` words, so equal names mean equal blocks. Blocks that come
    once keep their place, and only the others are sorted again, so the number of
    levels and most of the time depend on the longest repetition.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.names: list[np.ndarray] = []
        # Places, names and numbers of equal blocks of all blocks that come again, for each level.
        self.repeated: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        name = np.zeros(n, np.int32)
        active, key = np.arange(n), words
        while len(active):
            order = np.argsort(key, kind="stable")
            active, key = active[order], key[order]
            place, before = np.arange(len(active)), name[active]
            starts = np.diff(key, prepend=key[0]) != 0
            starts[0] = True
            begin = np.maximum.accumulate(np.where(starts, place, 0))
            starts_before = np.diff(before, prepend=-1) != 0
            name[active] = before + begin - np.maximum.accumulate(np.where(starts_before, place, 0))
            size = np.diff(np.append(np.flatnonzero(starts), len(active)))[np.cumsum(starts) - 1]
            again = size > 1
            active, size = active[again], size[again]
            self.names.append(name.copy())
            self.repeated.append((active, name[active], size))
            after = active + (1 << len(self.names) - 1)
            second = np.where(after < n, name[np.minimum(after, n - 1)].astype(np.int64) + 1, 0)
            key = name[active].astype(np.int64) * (n + 1) + second

    def common_length(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """Words that are equal from the places ``left < right`` on (``step`` 1), or up to before them (-1)."""
        total = np.zeros(len(left), np.int64)
        for level in reversed(range(len(self.names))):
            size = 1 << level
            a, b = (left + total, right + total) if step > 0 else (left - total - size, right - total - size)
            inside = (a >= 0) & (b + size <= len(self.names[0]))
            names = self.names[level]
            total += size * (inside & (names[np.where(inside, a, 0)] == names[np.where(inside, b, 0)]) & (a != b))
        return total


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every periodic run in a row of word numbers, by start and period.

    A run of period q holds a block of L words, L being the power of two from q
    on, at a multiple of L/2, and the same block q words later. Inside the run the
    places of a block form a progression with step q, so the next place after
    the block's own gives the only candidate for q: a range successor query over
    the block's part of the suffix array. The run is then extended both ways.
    """
    index = RepeatIndex(words)
    smallest = SMALLEST_BLOCK.bit_length() - 1
    none = np.zeros(0, np.int64)
    if len(index.repeated) <= smallest:
        return none, none, none
    places = np.sort(index.repeated[smallest][0])
    rank = index.names[-1][places]
    suffixes = np.argsort(rank)
    rank = rank[suffixes]
    tree = WaveletTree(suffixes)
    found = []
    for level in range(smallest, len(index.repeated)):
        size = 1 << level
        block, name, equal = index.repeated[level]
        aligned = block % (size // 2) == 0
        block, name, equal = block[aligned], name[aligned], equal[aligned]
        begin = np.searchsorted(rank, name)
        after = tree.successor(begin, begin + equal, np.searchsorted(places, block) + 1)
        period = np.where(after < 0, 0, places[after] - block)
        fits = (period > (0 if level == smallest else size // 2)) & (period <= size)
        found.append(np.stack([block[fits], period[fits]]))
    block, period = np.concatenate(found, axis=1)
    start = block - index.common_length(block, block + period, -1)
    length = block + period + index.common_length(block, block + period, 1) - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
    runs = np.unique(np.stack([start[long], period[long], length[long]]), axis=1)
    return runs[0], runs[2], runs[1]


def _joined(data: np.ndarray, start: np.ndarray, length: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """One text for each row: its words, joined by single spaces."""
    last = np.diff(row, append=rows) != 0
    sizes = length + ~last
    ends = np.cumsum(sizes)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - sizes), sizes)
    out = data[np.minimum(source, len(data) - 1)]
    out[ends[~last] - 1] = ord(" ")
    at = np.concatenate([[0], ends])[np.searchsorted(row, np.arange(rows + 1))]
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = words_of(batch.column("text"), SPACED)
        # Words of different texts count as different, so no run goes beyond its text.
        own = words.hashes + words.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        start, length, period = find_runs(own)
        n = len(own)
        covered = np.bincount(start + period, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
        kept = np.cumsum(covered)[:n] == 0
        row = words.row[start] if n else start
        run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        runs = pa.StructArray.from_arrays(
            [pa.array(start - words.first[row]), pa.array(length), pa.array(period)], fields=list(run_type)
        )
        yield pa.record_batch({
            "id": batch.column("id"),
            "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32()), runs),
            "collapsed": _joined(
                byte_column(batch.column("text"))[0], words.start[kept], words.length[kept], words.row[kept], batch.num_rows
            ),
        })


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, runs, collapsed)`` for each row: its periodic runs, and its text with each of them said once.

    Words stand between ASCII white space and are numbered from 0. A run is a
    stretch of at least six words that repeats its smallest period at least four
    times and can't be extended; ``runs`` lists ``start``, ``length`` and ``period``
    in words, by start and period. ``collapsed`` joins by single spaces all words
    that no run holds after its first period.

    Null and empty texts have no runs and an empty ``collapsed``. Repeated rows and
    ids give a row each, other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_collapse, f"id long, runs {RUNS_TYPE}, collapsed string").withColumnRenamed("id", id_col)


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each of ``docs``: the number of runs, the one that repeats most, and digests of runs and collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of length
    over period) describe the run with the most repetitions, the first of equals;
    without runs they are null. ``runs_sha256`` is over a line
    ``start,length,period`` for each run.
    """
    # Below 2**26 words, equal quotients mean equal fractions.
    most = F.expr("array_max(transform(runs, r -> struct(r.length / r.period as times, -r.start as s, -r.period as p, r.length as n)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return collapse_runs(docs, id_col, text_col).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        id_col, "n_runs", (-F.col("most.s")).alias("start"), F.col("most.n").alias("length"), (-F.col("most.p")).alias("period"),
        F.expr("1000 * most.n div -most.p").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
