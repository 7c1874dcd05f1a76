"""Number of word pieces in each text, by a longest-match automaton that never builds the pieces."""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
# Words kept with their counts in each task, and the longest of them.
CACHED_WORDS, CACHED_LENGTH = 500_000, 64


def read_pieces(path: str) -> list[str]:
    """The pieces of a vocabulary file: a sentencepiece ``.model`` or a tokenizer ``.json`` whose pieces mark word starts."""
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            return list(json.load(file)["model"]["vocab"])
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [
        model.id_to_piece(i) for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]


class PieceCounter(dict):
    """Counts the pieces of a word when it is always cut at the longest piece that fits.

    The trie of all pieces has a failure link at each node: where to go on when no
    piece continues, with the number of pieces that are finished on the way. A
    word is read once, from left to right, in time proportional to its length. A
    character that is no piece itself counts its UTF-8 bytes, as tokenizers with
    byte fallback do. As a dict it remembers common words.
    """

    def __init__(self, pieces: list[str]):
        super().__init__()
        self.next: list[dict[str, int]] = [{}]
        self.fail, self.done = [0], [0]
        whole = {p for p in pieces if p}
        for piece in sorted(whole | {c for p in whole for c in p}):
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    self.fail.append(0)
                    self.done.append(0)
                node = self.next[node][c]
            # The node stands for this piece alone: one is finished, and reading goes on at the root.
            self.done[node] = 1 if piece in whole else len(piece.encode("utf-8", "surrogatepass"))
        queue = deque(self.next[0].values())
        while queue:
            node = queue.popleft()
            for c, child in self.next[node].items():
                queue.append(child)
                if not self.done[child]:
                    at, done = self.fail[node], self.done[node]
                    while c not in self.next[at]:
                        done += self.done[at]
                        at = self.fail[at]
                    self.fail[child], self.done[child] = self.next[at][c], done

    def count(self, word: str) -> int:
        node = total = 0
        for c in word:
            while (after := self.next[node].get(c)) is None:
                if not node:
                    total += len(c.encode("utf-8", "surrogatepass"))
                    after = 0
                    break
                total += self.done[node]
                node = self.fail[node]
            node = after
        while node:
            total += self.done[node]
            node = self.fail[node]
        return total

    def __missing__(self, word: str) -> int:
        n = self.count(WORD_START + word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n
        return n


def token_counts(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_words, n_tokens)`` for each row: words at white space, and their word pieces.

    ``vocabulary`` is the path of a vocabulary file on the driver; without it the
    sentencepiece vocabulary in the folder ``TOKENIZER_DIR`` is used. Null and
    empty texts have 0 of both. Repeated rows are counted each.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces.value)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                found = (text.as_py() or "").split()
                words.append(len(found))
                tokens.append(sum(map(counter.__getitem__, found)))
            yield pa.record_batch({
                "id": batch.column("id"), "n_words": pa.array(words, pa.int64()), "n_tokens": pa.array(tokens, pa.int64())
            })

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(count, "id long, n_words long, n_tokens long").withColumnRenamed("id", id_col)
