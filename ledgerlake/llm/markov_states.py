"""A hidden Markov model of text: latent states learned from all training texts, and the exact likelihood of each text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import SPACED_LOWER, pack, slices, unpack, words_of
from ledgerlake.session import stored

STATES = 8
ITERATIONS = 6
# Added to every count of the word distribution.
SMOOTHING = 0.1
# Words are dealt to 2 ** CLASS_BITS classes by hash. A class has its own rate in each state, which its words
# divide by their counts. So the model has the same size for any number of words: 4 MB.
CLASS_BITS = 16
# Training reads texts in stretches of so many words, so many at a time; this bounds its memory.
STRETCH, STRETCHES = 512, 1024
# Distinct words of all slices that one task counts.
SHARD_WORDS = 1 << 21
END, UNKNOWN = 0, 1


def _list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each slice of texts: its distinct words, how often training texts hold them, and all texts as numbers of these."""
    block = TaskContext.get().partitionId() << 32
    for batch in slices(batches, "text"):
        words = words_of(batch.column("text"), SPACED_LOWER)
        trains = batch.column("trains").to_numpy(zero_copy_only=False).astype(bool)
        keys, number = np.unique(words.hashes, return_inverse=True)
        yield pa.record_batch({
            "block": pa.array([block]), "ids": _list(batch.column("id")), "trains": _list(trains),
            "sizes": _list(np.diff(words.first).astype(np.int32)), "words": pa.array([pack(number)]),
            "keys": _list(keys.view(np.int64)),
            "n": _list(np.bincount(number, trains[words.row], len(keys)).astype(np.int64)),
        })
        block += 1


WORDS_TYPE = (
    "block long, ids array<long>, trains array<boolean>, sizes array<int>, words binary, keys array<long>, n array<long>"
)


def _deal(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that deals the distinct words of each slice to shards: ranges of hashes, so that their order stays."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys, n in zip(*(batch.column(name) for name in ("block", "keys", "n"))):
                keys, n = keys.values.to_numpy(), n.values.to_numpy()
                shard = ((keys.view(np.uint64) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
                used, first = np.unique(shard, return_index=True)
                at = pa.array(np.append(first, len(keys)), pa.int32())
                yield pa.record_batch({
                    "shard": pa.array(used), "block": pa.array(np.full(len(used), block.as_py())),
                    "keys": pa.ListArray.from_arrays(at, pa.array(keys)), "n": pa.ListArray.from_arrays(at, pa.array(n)),
                })

    return deal


def _count(class_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that counts a shard's words and tells each slice the classes and counts of its own.

    A word's class is the first ``class_bits`` of its hash. One more row without ``block``
    has the shard's classes, each with the count of its words, and how many different
    ones training texts hold.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        shard = pa.Table.from_batches(parts).combine_chunks()
        keys, n = (shard[name].combine_chunks() for name in ("keys", "n"))
        distinct, word = np.unique(keys.flatten().to_numpy(), return_inverse=True)
        total = np.bincount(word, n.flatten().to_numpy()).astype(np.int64)
        kinds = (distinct.view(np.uint64) >> np.uint64(64 - class_bits)).astype(np.int32)
        number = shard["shard"][0].as_py()
        at = pa.array(keys.offsets.to_numpy() - keys.offsets[0].as_py(), pa.int32())
        yield pa.record_batch({
            "shard": pa.array(np.full(len(keys), number, np.int32)), "block": shard["block"].combine_chunks(),
            "classes": pa.ListArray.from_arrays(at, pa.array(kinds[word])),
            "counts": pa.ListArray.from_arrays(at, pa.array(total[word])), "words": pa.nulls(len(keys), pa.list_(pa.int64())),
        })
        used, kind = np.unique(kinds, return_inverse=True)
        yield pa.record_batch({
            "shard": pa.array([number], pa.int32()), "block": pa.array([None], pa.int64()), "classes": _list(used),
            "counts": _list(np.bincount(kind, total).astype(np.int64)), "words": _list(np.bincount(kind, total > 0).astype(np.int64)),
        })

    return count


COUNTS_TYPE = "shard int, block long, classes array<int>, counts array<long>, words array<long>"


@dataclass
class Vocabulary:
    """What the training texts say: ``counts`` of the end, of unknown words and of each class, and the different ``kinds`` of each."""

    counts: np.ndarray
    kinds: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.counts.sum())

    @property
    def words(self) -> int:
        """Distinct tokens."""
        return int(self.kinds[UNKNOWN + 1 :].sum()) + int(self.counts[END] > 0)

    def added(self) -> np.ndarray:
        """What smoothing adds to each symbol's count. The end and one unknown word always count."""
        return SMOOTHING * self.kinds


def _as_symbols(vocabulary: Vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that turns texts into symbols, each with an end, and sums what doesn't depend on states."""
    counts, usual = vocabulary.counts, vocabulary.counts + vocabulary.added()
    of_all = np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.words + 1))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, trains, sizes, words, told = (
                    batch.column(name)[row] for name in ("ids", "trains", "sizes", "words", "told")
                )
                sizes = sizes.values.to_numpy()
                words = unpack(words.as_py(), sizes.sum())
                symbol, count = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for part in told if told.is_valid else []:
                    count.append(part["counts"].values.to_numpy())
                    symbol.append(np.where(count[-1] > 0, part["classes"].values.to_numpy() + UNKNOWN + 1, UNKNOWN))
                symbol, count = np.concatenate(symbol)[words], np.concatenate(count)[words]
                text = np.repeat(np.arange(len(sizes)), sizes)
                rate = np.log10(count + SMOOTHING)
                base = np.bincount(text, rate, len(sizes)) + np.log10(counts[END] + SMOOTHING) - (sizes + 1) * of_all
                yield pa.record_batch({
                    "ids": _list(ids.values), "trains": _list(trains.values), "sizes": _list(sizes + 1),
                    "symbols": pa.array([pack(np.insert(symbol, np.cumsum(sizes), END))]),
                    "known": _list(np.bincount(text, count > 0, len(sizes)) + float(counts[END] > 0)), "base": _list(base),
                    "within": _list(np.bincount(text, rate - np.log10(usual[symbol]), len(sizes)).astype(float)),
                })

    return convert


SYMBOLS_TYPE = (
    "ids array<long>, trains array<boolean>, sizes array<int>, symbols binary, "
    "known array<double>, base array<double>, within array<double>"
)


@dataclass
class Model:
    """``start`` of texts, ``usual`` share of each state, ``moves`` between states and ``emits`` (symbol, state)."""

    start: np.ndarray
    usual: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def first_model(vocabulary: Vocabulary, states: int) -> Model:
    """States that stay for long and prefer symbols at random, which is enough to tell kinds of text apart."""
    taste = np.random.default_rng(1).normal(0, 0.5, (len(vocabulary.counts), states))
    taste[[END, UNKNOWN]] = 0
    emits = (vocabulary.counts + vocabulary.added())[:, None] * np.exp(taste)
    even = np.full(states, 1 / states)
    return Model(even, even, 0.95 * np.eye(states) + 0.05 / states, emits / emits.sum(axis=0))


def expected_counts(symbols: np.ndarray, begin: np.ndarray, length: np.ndarray, opens: np.ndarray, model: Model) -> np.ndarray:
    """Scaled forward-backward pass over stretches of ``symbols``: the states' expected counts, by row.

    The rows count the first state of texts, moves from each state, and each
    symbol. ``opens`` tells which stretches start a text; others start with the
    states' usual shares.
    """
    states = len(model.start)
    order = np.argsort(-length, kind="stable")
    begin, length, opens = begin[order], length[order], opens[order]
    active = np.searchsorted(-length, -np.arange(length[0]))
    ahead, scales = [], []
    for step, rows in enumerate(active):
        prior = ahead[-1][:rows] @ model.moves if step else np.where(opens[:, None], model.start, model.usual)
        chance = prior * model.emits[symbols[begin[:rows] + step]]
        scales.append(chance.sum(axis=1, keepdims=True))
        ahead.append(chance / scales[-1])
    counts = np.zeros((1 + states + len(model.emits), states))
    seen, share = np.empty(length.sum(), np.int64), np.empty((length.sum(), states))
    at, behind = 0, np.ones((0, states))
    for step in reversed(range(len(active))):
        rows = active[step]
        behind = np.concatenate([behind, np.ones((rows - len(behind), states))])
        symbol = symbols[begin[:rows] + step]
        seen[at : at + rows], share[at : at + rows] = symbol, ahead[step] * behind
        at += rows
        if step:
            behind = model.emits[symbol] * behind / scales[step]
            counts[1 : 1 + states] += ahead[step - 1][:rows].T @ behind
            behind = behind @ model.moves.T
    counts[1 : 1 + states] *= model.moves
    counts[0] = (ahead[0] * behind)[opens].sum(axis=0)
    for state in range(states):
        counts[1 + states :, state] = np.bincount(seen, share[:, state], len(model.emits))
    return counts


def _expect(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that sums the expected counts of all its training texts."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + len(model.start) + len(model.emits), len(model.start)))
        for batch in batches:
            for sizes, trains, data in zip(*(batch.column(name) for name in ("sizes", "trains", "symbols"))):
                sizes = sizes.values.to_numpy()
                trains = trains.values.to_numpy(zero_copy_only=False)
                symbols = unpack(data.as_py(), sizes.sum())
                first = (np.cumsum(sizes) - sizes)[trains]
                sizes = sizes[trains]
                parts = -(-sizes // STRETCH)
                part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                begin = np.repeat(first, parts) + STRETCH * part
                length = np.minimum(STRETCH, np.repeat(first + sizes, parts) - begin)
                for at in range(0, len(begin), STRETCHES):
                    some = slice(at, at + STRETCHES)
                    total += expected_counts(symbols, begin[some], length[some], part[some] == 0, model)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch({"row": pa.array(used)} | {f"s{i}": pa.array(total[used, i]) for i in range(total.shape[1])})

    return expect


def train(texts: DataFrame, vocabulary: Vocabulary, states: int = STATES, iterations: int = ITERATIONS) -> Model:
    """Baum-Welch training: each iteration sums the expected counts of all tasks and sets the model by them."""
    model = first_model(vocabulary, states)
    columns = [f"s{i}" for i in range(states)]
    chosen = texts.select("sizes", "trains", "symbols")
    for _ in range(iterations):
        shared = texts.sparkSession.sparkContext.broadcast(model)
        rows = (
            chosen.mapInArrow(lambda batches: _expect(shared.value)(batches), "row long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        )
        counts = np.zeros((1 + states + len(vocabulary.counts), states))
        counts[rows["row"].to_numpy()] = np.stack([rows[c].to_numpy() for c in columns], axis=1)
        start, moves, emits = counts[0] + 1, counts[1 : 1 + states] + 1, counts[1 + states :]
        usual = emits.sum(axis=0) + 1
        emits = emits + vocabulary.added()[:, None]
        model = Model(
            start / start.sum(), usual / usual.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0)
        )
        shared.unpersist()
    return model


def log_likelihood(symbols: np.ndarray, sizes: np.ndarray, model: Model) -> np.ndarray:
    """Log10 probability of each text by the scaled forward recursion: exact, whatever its length."""
    order = np.argsort(-sizes, kind="stable")
    begin = (np.cumsum(sizes) - sizes)[order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
    total, chance = np.zeros(len(sizes)), None
    for step, rows in enumerate(active):
        prior = chance[:rows] @ model.moves if step else model.start
        chance = prior * model.emits[symbols[begin[:rows] + step]]
        scale = chance.sum(axis=1)
        chance /= scale[:, None]
        total[:rows] += np.log10(scale)
    out = np.empty(len(sizes))
    out[order] = total
    return out


def score_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
    states: int = STATES, iterations: int = ITERATIONS,
) -> DataFrame:
    """``(<id_col>, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for each row.

    Tokens are the words between ASCII white space, A-Z as a-z, and an end. All
    texts but those where ``held_out`` is true train the model. ``score`` is the log10
    probability of the text by the hidden Markov model, ``base_score`` that by the
    smoothed shares of single tokens. ``n_known`` counts tokens that training texts
    hold, ``train_tokens`` is the number of all training tokens.

    Every training word is counted. Words are dealt to classes by hash; a class has its
    own rate in each state, which the counts of its words divide among them. This is the
    same for any amount of text. Words are told apart by 64 bits of hash.

    Null and empty texts are an end alone. Repeated rows and ids are scored each, and
    train each. A null ``held_out`` counts as false. Without training texts, every word is
    unknown. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
        (~F.coalesce(held_out, F.lit(False))).alias("trains"),
    )
    blocks = stored(texts.mapInArrow(_read_words, WORDS_TYPE), "text_words")
    entries, ends = (
        x or 0 for x in blocks.agg(F.sum(F.size("keys")), F.sum(F.size(F.filter("trains", lambda trains: trains)))).first()
    )
    shards = 1 + entries // SHARD_WORDS
    dealt = blocks.select("block", "keys", "n").mapInArrow(_deal(shards), "shard int, block long, keys array<long>, n array<long>")
    counted = stored(dealt.repartitionById(shards, "shard").mapInArrow(_count(CLASS_BITS), COUNTS_TYPE), "word_counts")
    own = counted.where("block is null").select(F.inline(F.arrays_zip("classes", "counts", "words")))
    classes = own.groupBy("classes").agg(F.sum("counts").alias("n"), F.sum("words").alias("kinds")).toArrow()
    vocabulary = Vocabulary(*np.zeros((2, UNKNOWN + 1 + (1 << CLASS_BITS)), np.int64))
    at = classes["classes"].to_numpy() + UNKNOWN + 1
    vocabulary.counts[END], vocabulary.counts[at] = ends, classes["n"].to_numpy()
    vocabulary.kinds[[END, UNKNOWN]], vocabulary.kinds[at] = 1, classes["kinds"].to_numpy()
    told = counted.where("block is not null").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("shard", "classes", "counts"))).alias("told")
    )
    symbols = stored(
        blocks.select("block", "ids", "trains", "sizes", "words").join(told, "block", "left")
        .drop("block").mapInArrow(_as_symbols(vocabulary), SYMBOLS_TYPE),
        "text_symbols",
    )
    model = texts.sparkSession.sparkContext.broadcast(train(symbols, vocabulary, states, iterations))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, trains, sizes, known, base, within = (
                    batch.column(name)[row].values for name in ("ids", "trains", "sizes", "known", "base", "within")
                )
                sizes = sizes.to_numpy()
                likely = log_likelihood(unpack(batch.column("symbols")[row].as_py(), sizes.sum()), sizes, model.value)
                yield pa.record_batch({
                    "id": ids, "held_out": pa.array(~trains.to_numpy(zero_copy_only=False)),
                    "n_tokens": pa.array(sizes, pa.int64()), "n_known": known.cast(pa.int64()),
                    "base_score": base, "score": pa.array(likely + within.to_numpy()),
                })

    scored = symbols.mapInArrow(score, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
