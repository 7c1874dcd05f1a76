"""Quality of documents against trusted text: perplexity of their characters, and how their words follow each other."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import byte_column, pack, slices, unpack, words_of
from ledgerlake.session import cut_lineage

# A document is rejected when fewer trusted documents of its language than this share are as odd.
TRUSTED_TAIL = 0.001
# Weight, in characters, of the language's usual perplexity: a few characters say little about a text.
PRIOR_CHARS = 50
# From this length on, the entropy of ordinary language hardly grows any more.
VARIETY_CHARS = 4096
# Weight, in word pairs, of the language's usual word order: a few pairs say little about a text.
PRIOR_PAIRS = 20
# Text whose word pairs are counted by one task. The number of tasks grows with the text, their memory doesn't.
SHARD_BYTES = 32 << 20
# Word pairs of a shard that are unpacked at once.
PAIRS_AT_ONCE = 1 << 18
# Log probabilities of spelled pairs are dealt in steps of a quarter.
SPELLING_STEPS = 4
# Trusted ids that are sent to all tasks: some 100 MB. More are joined by shuffling the texts.
BROADCAST_IDS = 1 << 22
SYMBOL_BITS = 7
SYMBOLS = 1 << SYMBOL_BITS

# The model's alphabet: white space, letters without case, digits as one, each ASCII mark, and the
# bytes of other characters folded to 64 symbols.
ALPHABET = np.zeros(256, np.uint32)
for _byte in range(128):
    if (_letter := chr(_byte).lower()) in string.ascii_lowercase:
        ALPHABET[_byte] = 1 + string.ascii_lowercase.index(_letter)
    elif _letter in string.digits:
        ALPHABET[_byte] = 27
    elif _letter in string.punctuation:
        ALPHABET[_byte] = 28 + string.punctuation.index(_letter)
ALPHABET[128:] = 64 + np.arange(128) % 64


def _grams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of every run of three symbols; each text is read as if it followed two blanks."""
    data, at = byte_column(batch.column("text"))
    sizes = np.diff(at)
    symbols = np.zeros(len(data) + 2 * len(sizes), np.uint32)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(data)) + 2 * row + 2
    symbols[place] = ALPHABET[data]
    return row, symbols[place - 2] << 2 * SYMBOL_BITS | symbols[place - 1] << SYMBOL_BITS | symbols[place]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SYMBOLS**3, np.int64)
    for batch in slices(batches, "text"):
        total += np.bincount(_grams(batch)[1], minlength=SYMBOLS**3)
    seen = np.flatnonzero(total)
    yield pa.record_batch({"gram": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})


def _discounted(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Modified Kneser-Ney terms for counts by context (row): the discounted shares, and the mass freed in each row.

    The three discounts, for counts of one, two and more, come from how many
    counts are one to four.
    """
    discounts = discounts_of(n)
    taken = discounts[np.minimum(n, 3)]
    total = n.sum(axis=1, keepdims=True)
    spare = np.where(total > 0, taken.sum(axis=1, keepdims=True) / np.maximum(total, 1), 1)
    return (n - taken) / np.maximum(total, 1), spare


def discounts_of(n: np.ndarray) -> np.ndarray:
    """What Kneser-Ney smoothing takes from counts of 0, 1, 2, and 3 or more."""
    often = [np.count_nonzero(n == k) for k in (1, 2, 3, 4)]
    ratio = often[0] / (often[0] + 2 * often[1]) if often[0] + often[1] else 0.5
    steps = [k - (k + 1) * ratio * often[k] / often[k - 1] if often[k - 1] else 0.5 for k in (1, 2, 3)]
    # A count is never used up, so that seen runs stay ahead of unseen ones.
    return np.array([0.0, *(min(k + 0.9, max(0.1, step)) for k, step in enumerate(steps))])


def spelling_model(texts: DataFrame) -> np.ndarray:
    """Interpolated modified Kneser-Ney model over runs of three symbols, from all texts of column ``text``.

    Returns the log probability of each run's last symbol. Lower orders count
    distinct contexts, not occurrences. The alphabet bounds the model: 2,097,152 runs.
    """
    found = texts.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    three = np.zeros(SYMBOLS**3, np.int64)
    three[found["gram"].to_numpy()] = found["n"].to_numpy()
    two = np.count_nonzero(three.reshape(SYMBOLS, SYMBOLS**2), axis=0)
    one = np.count_nonzero(two.reshape(SYMBOLS, SYMBOLS), axis=0)
    p_one = (one + 0.5) / (one.sum() + 0.5 * SYMBOLS)
    share, spare = _discounted(two.reshape(SYMBOLS, SYMBOLS))
    p_two = share + spare * p_one
    share, spare = _discounted(three.reshape(SYMBOLS**2, SYMBOLS))
    return np.log(share.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + spare.reshape(SYMBOLS, SYMBOLS, 1) * p_two).ravel().astype(np.float32)


def document_perplexity(texts: DataFrame, model: np.ndarray) -> DataFrame:
    """``(id, lang, trusted, chars, log_p, variety)``: UTF-8 bytes, log probability and variety of each row's text.

    ``variety`` is the entropy of the text's own runs, as a share of the highest
    that its length allows: near 1 where hardly a run comes twice, near 0 for one
    word over and over. Texts without a character have null for both.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            rows = batch.num_rows
            row, gram = _grams(batch)
            key, n = np.unique(row.astype(np.uint64) << np.uint64(3 * SYMBOL_BITS) | gram, return_counts=True)
            own = (key >> np.uint64(3 * SYMBOL_BITS)).astype(np.int64)
            chars = np.bincount(row, minlength=rows)
            entropy = np.log(np.maximum(chars, 1)) - np.bincount(own, n * np.log(n), rows) / np.maximum(chars, 1)
            highest = np.log(np.clip(chars, 2, VARIETY_CHARS))
            yield pa.record_batch({
                "id": batch.column("id"), "lang": batch.column("lang"), "trusted": batch.column("trusted"), "chars": pa.array(chars),
                "log_p": pa.array(np.bincount(row, shared.value[gram], rows).astype(float), mask=chars == 0),
                "variety": pa.array(entropy / highest, mask=chars < 2),
            })

    return texts.select("id", "text", "lang", "trusted").mapInArrow(
        score, "id long, lang string, trusted int, chars long, log_p double, variety double"
    )


def _deal_pairs(shards: int, model: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that deals the word pairs of each slice of texts to shards by hash, with the pairs' spelling.

    A row has one slice's pairs for one shard, sorted by hash: the steps from hash to
    hash, the texts' places in the slice, the spelling and the number of times. Only
    the slice's first row has the texts' ids and numbers of pairs.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            pair, whole = words.runs(2)
            first = np.flatnonzero(whole)
            if not len(first):
                continue
            # The log probability of all characters from the first word to behind the second.
            so_far = np.concatenate([[0.0], np.cumsum(model.value[_grams(batch)[1]], dtype=float)])
            behind = np.minimum(words.start + words.length + 1, len(so_far) - 1)
            spelled = (so_far[words.start[first]] - so_far[behind[first + 1]]) * SPELLING_STEPS
            pair, row = pair[first], words.row[first]
            # The upper half of the hash gives the shard, the lower half tells its pairs apart.
            key = ((pair >> np.uint64(32)) * np.uint64(shards) & ~np.uint64(0xFFFFFFFF)) | (pair & np.uint64(0xFFFFFFFF))
            order = np.argsort(key, kind="stable")
            key, place = key[order].view(np.int64), row[order]
            starts = np.flatnonzero((np.diff(key, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
            n = np.diff(np.append(starts, len(key)))
            key, place, spelled = key[starts], place[starts], np.clip(spelled[order][starts], 0, 255)
            used, at = np.unique(key >> 32, return_index=True)
            parts = [slice(s, e) for s, e in zip(at, np.append(at[1:], len(key)))]
            nothing = [None] * (len(used) - 1)
            yield pa.record_batch({
                "shard": pa.array(used, pa.int32()), "block": pa.array(np.full(len(used), block)),
                "ids": pa.array([batch.column("id").to_pylist(), *nothing], pa.list_(pa.int64())),
                "pairs": pa.array([np.bincount(row, minlength=batch.num_rows), *nothing], pa.list_(pa.int64())),
                "trusted": pa.array([batch.column("trusted").to_numpy()] * len(used), pa.list_(pa.int8())),
                "size": pa.array([part.stop - part.start for part in parts], pa.int32()),
                "steps": pa.array([pack(np.diff(key[part] & 0xFFFFFFFF, prepend=0)) for part in parts]),
                "places": pa.array([pack(place[part]) for part in parts]),
                "spelled": pa.array([pack(spelled[part]) for part in parts]),
                "n": pa.array([pack(n[part]) for part in parts]),
            })
            block += 1

    return deal


PAIRS_TYPE = (
    "shard int, block long, ids array<long>, pairs array<long>, trusted array<byte>, "
    "size int, steps binary, places binary, spelled binary, n binary"
)


def _score_pairs(trusted_pairs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that counts a shard's pairs in trusted texts, and sums over each text what these counts tell."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        shard = pa.Table.from_batches(parts)
        trusted = [flags.values.to_numpy() for flags in shard["trusted"]]
        texts = np.cumsum([0, *map(len, trusted)])
        ends = np.cumsum([0, *shard["size"].to_pylist()])
        # Rows are unpacked some at a time, as a shard's numbers take many times their packed space.
        cuts = np.unique(np.searchsorted(ends, [*range(0, int(ends[-1]), PAIRS_AT_ONCE), ends[-1]]))
        steps = [(slice(a, b), slice(ends[a], ends[b])) for a, b in zip(cuts[:-1], cuts[1:])]

        def numbers(name: str, rows: slice) -> list[np.ndarray]:
            return [unpack(data.as_py(), size) for data, size in zip(shard[name][rows], np.diff(ends)[rows].tolist())]

        def counts(rows: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Each pair's text, its number of times, and this number again if the text is trusted."""
            text = np.concatenate([places + first for places, first in zip(numbers("places", rows), texts[rows])])
            n = np.concatenate(numbers("n", rows))
            return text, n, n * np.concatenate(trusted[rows])[text - texts[rows.start]]

        key = np.empty(ends[-1], np.uint32)
        for rows, pairs in steps:
            key[pairs] = np.concatenate([np.cumsum(x) for x in numbers("steps", rows)])
        different = np.sort(key)
        different = different[np.concatenate([[True], different[1:] != different[:-1]])]
        total = np.zeros(len(different), np.int64)
        for rows, pairs in steps:
            # From here on, a pair's place among the different ones stands for it.
            key[pairs] = np.searchsorted(different, key[pairs])
            np.add.at(total, key[pairs].astype(np.int64), counts(rows)[2])
        del different
        discounts = discounts_of(total)
        spare = sum(discounts[k] * np.count_nonzero(total == k) for k in (1, 2)) + discounts[3] * np.count_nonzero(total > 2)
        spare = spare / total.sum() if total.any() else 1.0
        gains = np.zeros(texts[-1], np.float32)
        for rows, pairs in steps:
            text, n, own = counts(rows)
            # What a trusted text says itself is no evidence for it.
            others = total[key[pairs]] - own
            seen = (others - discounts[np.minimum(others, 3)]) / max(1, trusted_pairs)
            gain = n * np.log(seen * np.exp(np.concatenate(numbers("spelled", rows)) / SPELLING_STEPS) + spare)
            first, last = texts[rows.start], texts[rows.stop]
            gains[first:last] = np.bincount(text - first, gain, last - first)
        yield from pa.table({
            "block": shard["block"], "ids": shard["ids"], "pairs": shard["pairs"],
            "gains": pa.ListArray.from_arrays(pa.array(texts, pa.int32()), pa.array(gains)),
        }).to_batches()

    return score


def word_order(texts: DataFrame, model: np.ndarray) -> DataFrame:
    """``(id, pairs, log_order)``: word pairs of each id's text, and how much likelier other trusted texts make them.

    ``texts`` has ``id``, ``text`` and ``trusted`` (0 or 1). A pair's probability
    interpolates its discounted share (modified Kneser-Ney) of all pairs of other trusted texts
    with its spelling by ``model``; ``log_order`` sums the logarithm of this probability
    over that of the spelling alone. Ordinary text gains much from pairs that others
    say too; shuffled and invented words gain nothing.

    No pair is left out, however rare: pairs are dealt by hash to as many shards as
    the text needs, each shard counts its own and sums them per text, and only these
    sums are shuffled again, slice by slice. A shard tells pairs apart by 32 bits of hash, so one in a
    thousand new pairs looks known, however large the corpus. Texts under two words give no row.
    """
    size, trusted_pairs = texts.agg(
        F.sum(F.octet_length("text")),
        F.sum(F.when(F.col("trusted") == 1, F.greatest(F.lit(0), F.regexp_count("text", F.lit("[0-9A-Za-z\\x80-\\x{10FFFF}]+")) - 1))),
    ).first()
    shards = 1 + (size or 0) // SHARD_BYTES
    dealt = texts.select("id", "text", "trusted").mapInArrow(
        _deal_pairs(shards, texts.sparkSession.sparkContext.broadcast(model)), PAIRS_TYPE
    )
    scored = dealt.repartitionById(shards, "shard").mapInArrow(
        _score_pairs(trusted_pairs or 0), "block long, ids array<long>, pairs array<long>, gains array<float>"
    )
    by_block = scored.groupBy("block").agg(
        F.max("ids").alias("ids"), F.max("pairs").alias("pairs"), F.collect_list("gains").alias("gains")
    )
    summed = F.expr("aggregate(gains, transform(pairs, x -> 0D), (x, y) -> zip_with(x, y, (a, b) -> a + b))")
    return (
        by_block.select(F.inline(F.arrays_zip("ids", "pairs", summed.alias("gains"))).alias("id", "pairs", "gains"))
        .where("pairs > 0").groupBy("id").agg(F.sum("pairs").alias("pairs"), F.sum("gains").alias("log_order"))
    )


def quality_by_perplexity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``(<id_col>, lang, perplexity, most, variety, least, disorder, wildest, keep)`` for each document id.

    The model learns from all documents that ``labels`` (``doc_id, quality``)
    marks with quality 1. A document is kept unless its perplexity is above
    ``most``, which 99.9% of its language's trusted documents stay under, or its
    variety is below ``least``, which 99.9% of them reach: endless repetition is
    easy to predict and still worthless. Nor is it kept if its ``disorder``, the
    inverse of what its word pairs gain from trusted texts (see ``word_order``), is above
    ``wildest``, which 99.9% of them stay under: shuffled words are made of ordinary
    characters. Languages without trusted documents use the bounds of all trusted
    documents. Both log perplexities of short texts are drawn towards the
    language's mean, so that a few odd characters or words don't reject a text.

    Null and empty texts have no perplexity and are not kept: they hold nothing
    to learn from. Rows that share an id are scored as one text, rows with a null
    id are left out. Without any trusted document everything with text is kept.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("id is not null")
    trusted = cut_lineage(labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("id")).distinct())
    if trusted.count() <= BROADCAST_IDS:
        trusted = F.broadcast(trusted)
    model = spelling_model(texts.join(trusted, "id", "left_semi"))
    marked = texts.join(trusted.withColumn("trusted", F.lit(1)), "id", "left").fillna(0, "trusted")
    spelled = document_perplexity(marked, model).groupBy("id").agg(
        F.max("lang").alias("lang"), (F.max("trusted") == 1).alias("trusted"), F.sum("chars").alias("chars"),
        F.sum("log_p").alias("log_p"), F.try_divide(F.sum(F.col("variety") * F.col("chars")), F.sum("chars")).alias("variety"),
    )
    scores = cut_lineage(spelled.join(word_order(marked, model), "id", "left"))
    known = scores.where("trusted and chars > 0")
    usual = known.groupBy(F.col("lang").alias("_lang")).agg(
        (F.sum("log_p") / F.sum("chars")).alias("usual"), F.try_divide(F.sum("log_order"), F.sum("pairs")).alias("usual_order")
    )
    usual_all, order_all = (x or 0.0 for x in known.agg(
        F.sum("log_p") / F.sum("chars"), F.try_divide(F.sum("log_order"), F.sum("pairs"))).first())
    drawn = cut_lineage(
        scores.join(usual, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumn("perplexity", F.exp(-(F.col("log_p") + PRIOR_CHARS * F.coalesce("usual", F.lit(usual_all)))
                                        / (F.col("chars") + PRIOR_CHARS)))
        .withColumn("disorder", F.exp(-(F.coalesce("log_order", F.lit(0.0)) + PRIOR_PAIRS * F.coalesce("usual_order", F.lit(order_all)))
                                      / (F.coalesce("pairs", F.lit(0)) + PRIOR_PAIRS)))
        .select("id", "lang", "trusted", "perplexity", "variety", "disorder")
    )
    bounds = [
        F.percentile_approx("perplexity", 1 - TRUSTED_TAIL, 100_000).alias("most"),
        F.percentile_approx("variety", TRUSTED_TAIL, 100_000).alias("least"),
        F.percentile_approx("disorder", 1 - TRUSTED_TAIL, 100_000).alias("wildest"),
    ]
    by_lang = drawn.where("trusted").groupBy(F.col("lang").alias("_lang")).agg(*bounds)
    overall = drawn.where("trusted").agg(*bounds).first().asDict()
    return (
        drawn.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumns({name: F.coalesce(name, F.lit(bound).cast("double")) for name, bound in overall.items()})
        .select(F.col("id").alias(id_col), "lang", "perplexity", "most", "variety", "least", "disorder", "wildest",
                F.expr("perplexity is not null and coalesce(perplexity <= most, true) and coalesce(variety >= least, true)"
                       " and coalesce(disorder <= wildest, true)").alias("keep"))
    )


def keep_fluent(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **columns: str) -> DataFrame:
    """Remove the documents that ``quality_by_perplexity`` doesn't keep. Rows with a null id stay."""
    rejected = quality_by_perplexity(docs, labels, id_col, **columns).where("not keep").select(id_col)
    return docs.join(rejected, id_col, "left_anti")
