"""Which tokens of two tokenizers cover the same text, and how often the corpus links them."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.words import slices
from ledgerlake.session import stored

# How the byte-level tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder's pattern runs out of stack on much longer white space.
LONG_SPACE = 50_000
# Linked id pairs that are sent to all tasks: some 40 MB. More are joined by shuffling both sides.
BROADCAST_PAIRS = 500_000

# Text that is encoded at once; its tokens take some 60 times the space until they are written out.
SLICE_BYTES = 1 << 20

LINKS_TYPE = "array<struct<a:int,b:int,n:int>>"


def _byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable ones stand for themselves, others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """A byte-level tokenizer from the text of its ``.json`` file; ``pieces`` has the bytes of each id."""

    def __init__(self, file: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(file)
        self.whole.encode_special_tokens = True
        content = json.loads(file)
        special = {token["content"] for token in content["added_tokens"]}
        letters = _byte_letters()
        ranks = {
            bytes(letters[c] for c in piece): i for piece, i in content["model"]["vocab"].items() if piece not in special
        }
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self.fast = Encoding("byte_pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def _piece_bytes(model) -> list[bytes]:
    """The bytes of each id of a sentencepiece model."""
    return [
        bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
        else b"" if model.is_control(i) or model.is_unknown(i)
        else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(len(model))
    ]


def _printed(size: int, mark: str) -> np.ndarray:
    return np.array([f"{i}{mark}" for i in range(size)], object)


def _aligner(byte_file: str, piece_model: bytes):
    """A task function that encodes texts with both tokenizers and groups the tokens between shared ends."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        first, second = BytePairs(byte_file), SentencePieceProcessor(model_proto=piece_model)
        pieces = first.pieces, _piece_bytes(second)
        lengths = [np.array([len(p) for p in side]) for side in pieces]
        inner = [_printed(len(side), ",") for side in pieces]
        closing = [_printed(len(side), mark) for side, mark in zip(pieces, "|;")]
        link_type = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])

        for batch in slices(batches, "text", SLICE_BYTES):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            rows = []
            for text, b in zip(texts, second.encode(texts, num_threads=1)):
                a = first.encode(" " + text) if text else []
                whole = (" " + text).encode()
                same = all(b"".join(map(side.__getitem__, ids)) == whole for side, ids in zip(pieces, (a, b)))
                rows.append((a, b) if same and text else ([], []))
            sizes = [np.array([len(row[side]) for row in rows]) for side in (0, 1)]
            a, b = (np.fromiter((i for row in rows for i in row[side]), np.int64, sizes[side].sum()) for side in (0, 1))

            # Both sides of a text have equal bytes, so ends may count on through all texts.
            a_ends, b_ends = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
            ending_at = np.full(int(a_ends[-1]) + 1 if len(a) else 1, -1)
            ending_at[a_ends] = np.arange(len(a))
            b_last = np.flatnonzero(ending_at[b_ends] >= 0)
            a_last = ending_at[b_ends[b_last]]

            # A group's tokens of the first side stand before those of the second.
            group = np.arange(len(b_last))
            a_group = np.repeat(group, np.diff(a_last, prepend=-1))
            b_group = np.repeat(group, np.diff(b_last, prepend=-1))
            a_place = np.arange(len(a)) + np.append(0, b_last[:-1] + 1)[a_group]
            b_place = np.arange(len(b)) + a_last[b_group] + 1
            parts = np.empty(len(a) + len(b), object)
            parts[a_place], parts[b_place] = inner[0][a], inner[1][b]
            parts[a_place[a_last]], parts[b_place[b_last]] = closing[0][a[a_last]], closing[1][b[b_last]]
            parts, at = parts.tolist(), np.append(0, np.cumsum(sizes[0] + sizes[1]))

            row = np.repeat(np.arange(len(rows)), sizes[0])[a_last]
            links, n = np.unique((row * len(pieces[0]) + a[a_last]) * len(pieces[1]) + b[b_last], return_counts=True)
            left, right = np.divmod(links, len(pieces[1]))
            link_row, left = np.divmod(left, len(pieces[0]))
            yield pa.record_batch({
                "id": batch.column("id"),
                "n_a": pa.array(sizes[0]), "n_b": pa.array(sizes[1]),
                "n_groups": pa.array(np.bincount(row, minlength=len(rows))),
                "groups": pa.array(["".join(parts[s:e])[:-1] for s, e in zip(at[:-1], at[1:])]),
                "links": pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(link_row, np.arange(len(rows) + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (left, right, n)], fields=list(link_type)),
                ),
            })

    return align


def align_tokens(
    docs: DataFrame, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``(<id_col>, n_a, n_b, n_groups, groups, links)`` for each row: its tokens by two tokenizers, side by side.

    A is the byte-level tokenizer of the file ``byte_vocabulary`` (``.json``), given a
    space and the text; B is the sentencepiece model ``piece_vocabulary``, which adds
    the space itself. Both are read on the driver and default to files of the folder
    ``TOKENIZER_DIR``. Wherever a token of A and one of B end at the same byte, a
    group ends. ``groups`` writes them as ``a1,a2|b1;a3|b2,b3``; ``links`` counts the id
    pairs that end groups.

    Null and empty texts, and texts whose bytes a tokenizer changes, have no tokens.
    Names of special tokens inside texts are ordinary text. Repeated rows are aligned
    each, other columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_vocabulary or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_file = file.read()
    with open(piece_vocabulary or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        piece_model = file.read()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        _aligner(byte_file, piece_model),
        f"id long, n_a long, n_b long, n_groups long, groups string, links {LINKS_TYPE}",
    ).withColumnRenamed("id", id_col)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, total, best)``: how many links of all texts join two ids, and whether no other A id has more with this B id."""
    totals = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("total"))
    # A vocabulary bounds how many ids meet one B id.
    return totals.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy("b")))


def link_support(aligned: DataFrame) -> DataFrame:
    """All columns of ``aligned`` but ``links``, with ``n_links``, ``n_best`` and ``count_sum`` for each row.

    ``n_links`` counts the row's links, ``n_best`` those whose id pair is the most
    frequent of its B id, and ``count_sum`` adds up the totals of all links' pairs
    (see ``link_counts``). The rows are stored once, so drop large columns before.
    """
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned_tokens")
    counts = stored(link_counts(rows), "link_counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = rows.select("_row", F.inline("links")).join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum("n").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("total")).alias("count_sum"),
    )
    return rows.drop("links").join(sums, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])


def alignment_summary(docs: DataFrame, id_col: str = "doc_id", **options: str) -> DataFrame:
    """Token, group and link counts of each row, with a digest of its ``groups`` (empty without tokens)."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(docs, id_col=id_col, **options).withColumn("groups_sha256", digest).drop("groups")
    return link_support(aligned).select(
        id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
