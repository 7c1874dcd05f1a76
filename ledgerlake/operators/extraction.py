"""Running an extractor (a language model, say) over filing bytes on the executors.

The extractor is any ``bytes -> str`` callable that returns the reply text for
one filing. It runs inside ``mapInPandas`` tasks, so filings are processed in
parallel across the cluster; ``concurrency`` caps how many tasks call it at
once (a remote model's rate limit, for example). A failure is recorded on its
row instead of failing the job. Task retries may call the extractor twice for
a file, so it must be safe to repeat.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers may not have this package installed: ship the helpers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Extractor = Callable[[bytes], str]

REPLY_SCHEMA = "file_name string, path string, text string, error string"

_STREAM = re.compile(rb"stream\r?\n(.*?)\r?\nendstream", re.S)
_SHOWN_TEXT = re.compile(rb"\(((?:[^()\\]|\\.)*)\)\s*Tj")


def text_layer(content: bytes) -> str:
    """Text shown by a PDF's Flate-compressed content streams (``(...) Tj``), one run per line.

    It needs no model and reads only what the file itself states; a scanned,
    encrypted or damaged file gives an empty string.
    """
    if not content.startswith(b"%PDF-"):
        return ""
    runs = []
    for raw in _STREAM.findall(content):
        try:
            data = zlib.decompress(raw)
        except zlib.error:
            continue
        runs.extend(m.decode("latin-1") for m in _SHOWN_TEXT.findall(data))
    return "\n".join(runs)


def _runner(extractor: Extractor):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, errors = [], []
            for content in batch["content"]:
                try:
                    texts.append(extractor(bytes(content) if content is not None else b""))
                    errors.append(None)
                except Exception as exc:  # one bad file must not fail the batch
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {"file_name": batch["file_name"], "path": batch["path"], "text": texts, "error": errors}
            )

    return run


def extract_replies(filings: DataFrame, extractor: Extractor = text_layer, concurrency: int | None = None) -> DataFrame:
    """One reply per filing: ``(file_name, path, text, error)``."""
    rows = filings.select("file_name", "path", "content")
    if concurrency:
        rows = rows.repartition(concurrency)
    return rows.mapInPandas(_runner(extractor), REPLY_SCHEMA)


def as_thread_messages(extracted: DataFrame, at) -> DataFrame:
    """Replies as extraction-thread messages: the request, then the reply when there is one."""
    ts = F.lit(at).cast("timestamp")
    request = extracted.select(
        F.concat(F.lit("req-"), F.md5(F.col("file_name"))).alias("message_id"), "file_name",
        F.lit(1).cast("bigint").alias("seq"), F.lit("user").alias("role"),
        F.lit("Extract the filing record as one JSON object.").alias("text"),
        ts.alias("created_at"), ts.alias("received_at"),
    )
    answer = extracted.where(F.col("text").isNotNull()).select(
        F.concat(F.lit("rep-"), F.md5(F.concat_ws("\n", "file_name", "text"))).alias("message_id"), "file_name",
        F.lit(2).cast("bigint").alias("seq"), F.lit("assistant").alias("role"), "text",
        ts.alias("created_at"), ts.alias("received_at"),
    )
    return request.unionByName(answer)
