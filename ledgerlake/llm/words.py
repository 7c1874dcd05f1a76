"""Word hashes of whole texts, computed on Arrow batches a few megabytes at a time.

A word is a run of ASCII letters, digits and non-ASCII characters, or with the
tables ``SPACED`` and ``SPACED_LOWER`` whatever stands between ASCII white space.
A-Z count as a-z except with ``SPACED``. Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 4 << 20
# Characters of a word hashed for all words at once; the few longer words are hashed one by one.
LONG_WORD = 48

FOLD = np.zeros(256, np.uint8)
for _byte in range(256):
    if chr(_byte).isascii() and chr(_byte).isalnum() or _byte >= 128:
        FOLD[_byte] = ord(chr(_byte).lower()) if _byte < 128 else _byte

SPACED = np.arange(256, dtype=np.uint8)
SPACED[0] = 255  # a zero ends words, and no UTF-8 text holds this byte
SPACED[[9, 10, 11, 12, 13, 32]] = 0
SPACED_LOWER = SPACED.copy()
SPACED_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pack(values: np.ndarray) -> bytes:
    """Numbers below 2**32 in little space: bytes of equal weight lie together."""
    return pa.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, "zstd"), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


@dataclass
class Words:
    """The words of some rows: word ``i`` belongs to row ``row[i]``; row ``r`` has words ``first[r]:first[r + 1]``.

    ``start`` and ``length`` give each word's bytes in the array of ``byte_column``.
    """

    hashes: np.ndarray
    row: np.ndarray
    first: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and where such a run stays in its row."""
        n = len(self.hashes)
        total = np.zeros(n, np.uint64)
        for k in range(min(size, n)):
            total[: n - k] += mix(self.hashes[k:] + np.uint64(k * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        whole = np.zeros(n, bool)
        if n >= size:
            whole[: n - size + 1] = self.row[: n - size + 1] == self.row[size - 1 :]
        return mix(total), whole


def byte_column(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offset of each text (one more than rows)."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text_col: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part has about ``limit`` bytes of text, and one text at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = byte_column(batch.column(text_col))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def words_of(texts: pa.Array, fold: np.ndarray = FOLD) -> Words:
    data, at = byte_column(texts)
    folded = fold[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[at[:-1]] = inside[at[:-1]]
    start = np.flatnonzero(begins)
    stops = ~inside
    stops[at] = True
    edges = np.flatnonzero(stops)
    length = edges[np.searchsorted(edges, start, "right")] - start
    hashes = np.full(len(start), 0xCBF29CE484222325, np.uint64)
    going = np.arange(len(start))
    for k in range(LONG_WORD):
        going = going[length[going] > k]
        if not len(going):
            break
        hashes[going] = (hashes[going] ^ folded[start[going] + k]) * np.uint64(0x100000001B3)
    hashes = mix(hashes)
    for i in np.flatnonzero(length > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(folded[start[i] : start[i] + length[i]].tobytes())
    first = np.searchsorted(start, at)
    return Words(hashes, np.repeat(np.arange(len(at) - 1), np.diff(first)), first, start, length)
