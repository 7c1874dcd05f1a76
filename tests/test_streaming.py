"""Streams consumed in several micro-batches equal the batch results, and restarts add nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.streaming import facts as stream_facts
from ledgerlake.streaming import replies as stream_replies


def split_into_files(spark, src: str, name: str, order: str, parts: int) -> str:
    """Copy a table as a folder of ``parts`` files, one per arrival slice."""
    folder = tempfile.mkdtemp(prefix="ledgerlake-stream-src-")
    df = spark.read.parquet(f"{src}/{name}.parquet")
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_reply_stream_in_batches(spark, sf001):
    src = split_into_files(spark, sf001, "assistant_replies", "received_at", 5)
    out = tempfile.mkdtemp(prefix="ledgerlake-stream-out-")
    stream_replies.run_reply_stream(spark, src, out, files_per_batch=1)
    status = stream_replies.current_records(spark, out)
    expected = jobs.processing_summary(spark, sf001)
    assert rows(status, expected.columns) == rows(expected, expected.columns)
    loaded = stream_replies.compact_store(spark, out, jobs.DEFAULT_RUN_TIME)
    ok = expected.where("status = 'ok'").count()
    assert spark.read.parquet(f"{out}/store/filing_documents.parquet").count() == ok
    before = loaded.count()
    stream_replies.run_reply_stream(spark, src, out, files_per_batch=1)
    assert stream_replies.current_records(spark, out).count() == before


def test_fact_stream_in_batches(spark, sf001):
    src = split_into_files(spark, sf001, "ixbrl_html", "path", 4)
    out = tempfile.mkdtemp(prefix="ledgerlake-stream-out-")
    got = stream_facts.stream_html_facts(spark, src, out)
    expected = jobs.all_facts(spark, sf001)
    cols = ["path", "fact_pos", "tag", "name", "value_num", "value_text"]
    assert rows(got, cols) == rows(expected, cols)
    again = stream_facts.stream_html_facts(spark, src, out)
    assert again.count() == expected.count()


def test_reply_stream_keeps_tables_current_while_running(spark, sf001):
    src = split_into_files(spark, sf001, "assistant_replies", "received_at", 3)
    out = tempfile.mkdtemp(prefix="ledgerlake-stream-out-")
    query = stream_replies.run_reply_stream(
        spark, src, out, files_per_batch=1, loaded_at=jobs.DEFAULT_RUN_TIME, compact_every=1,
        processing_time="1 second",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    ok = jobs.processing_summary(spark, sf001).where("status = 'ok'").count()
    assert spark.read.parquet(f"{out}/store/filing_documents.parquet").count() == ok
