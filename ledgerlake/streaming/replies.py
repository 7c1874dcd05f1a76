"""File records kept current as extraction replies arrive.

The stream keeps one state row per file: whether it has been seen and its
latest assistant message by (seq, created_at, message_id). That maximum is
unchanged by redelivered copies and by late messages with a lower seq, and the
state stays one row per file however many messages arrive. Each micro-batch
receives only the files whose state changed, turns them into records with the
batch rules, and writes them as that batch's change set
(``changes/epoch=<batch id>``, replaced on retry, so a restarted batch never
doubles rows). The current records are each file's newest change; the four
tables are rebuilt from the current ``ok`` records (at the end of a run, or
every few micro-batches of a running stream), so a file that stops being
``ok`` leaves the tables. The checkpoint makes a restart resume after the last
committed batch.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import stable_document_id
from ledgerlake.operators import records, replies
from ledgerlake.schemas import HEADER_FIELDS, METRIC_FIELDS, RECORD_FIELDS, STATUS_OK
from ledgerlake.sources import sinks
from ledgerlake.streaming.sources import stream_table

CHANGE_DDL = (
    "file_name string, status string, document_id bigint, "
    + ", ".join([f"{h} string" for h in HEADER_FIELDS] + [f"{m} double" for m in METRIC_FIELDS])
    + ", epoch bigint"
)


def source_tag(root: str) -> str:
    """Short stable tag of a source folder, so each source keeps its own checkpoint."""
    return hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]


def _write_changes(out_root: str, loaded_at: dt.datetime | None, compact_every: int | None):
    def write(changed: DataFrame, epoch: int) -> None:
        recs = replies.records_from_latest(changed.select("file_name", "text"))
        rows = recs.select(
            "file_name", "status",
            F.when(F.col("status") == STATUS_OK, stable_document_id(F.col("file_name"))).alias("document_id"),
            *RECORD_FIELDS,
        )
        rows.write.mode("overwrite").parquet(f"{out_root}/changes/epoch={epoch}")
        if compact_every and loaded_at is not None and (epoch + 1) % compact_every == 0:
            compact_store(changed.sparkSession, out_root, loaded_at)

    return write


def current_records(spark: SparkSession, out_root: str) -> DataFrame:
    """Each file's newest change."""
    changes = spark.read.schema(CHANGE_DDL).option("basePath", f"{out_root}/changes").parquet(f"{out_root}/changes")
    newest = changes.groupBy("file_name").agg(F.max_by(F.struct(*[c for c in changes.columns if c != "file_name"]),
                                                        F.col("epoch")).alias("r"))
    return newest.select("file_name", "r.*").drop("epoch")


def run_reply_stream(
    spark: SparkSession,
    root: str,
    out_root: str,
    files_per_batch: int | None = None,
    loaded_at: dt.datetime | None = None,
    compact_every: int | None = None,
    processing_time: str | None = None,
):
    """Consume reply files, committing one change set per micro-batch.

    By default every file available now is consumed and the call returns. With
    ``processing_time`` (``"1 minute"``, say) the stream keeps running and the
    query handle is returned; ``compact_every`` then rebuilds the four tables
    after every that many micro-batches, so they stay current while it runs.
    """
    messages = stream_table(spark, root, "assistant_replies", files_per_batch)
    writer = (
        replies.latest_by_file(messages)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .foreachBatch(_write_changes(out_root, loaded_at, compact_every))
    )
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def compact_store(spark: SparkSession, out_root: str, loaded_at: dt.datetime) -> DataFrame:
    """Rebuild the four tables from the current ``ok`` records; returns the current records."""
    current = current_records(spark, out_root)
    path = f"{out_root}/current"
    sinks.write_frame(current, path)
    staged = spark.read.schema(CHANGE_DDL.replace(", epoch bigint", "")).parquet(path)
    ok = staged.where(F.col("status") == STATUS_OK)
    sinks.write_tables(records.build_tables(ok, loaded_at), f"{out_root}/store")
    return staged


def stream_reply_load(spark: SparkSession, root: str, out_root: str, loaded_at: dt.datetime) -> DataFrame:
    run_reply_stream(spark, root, out_root)
    return compact_store(spark, out_root, loaded_at)


def stream_reply_status(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    run_reply_stream(spark, root, out_root)
    return current_records(spark, out_root).select("file_name", "fiscal_year", "status")
