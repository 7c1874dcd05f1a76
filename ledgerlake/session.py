"""Session-level settings the jobs rely on: shared folders and run times."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.ledgerlake.output.dir"

# Settings the jobs are designed around; apply them when building a cluster session.
# Adaptive execution picks join strategies from runtime sizes, coalesces small
# shuffle partitions and splits a skewed join key's partition across tasks.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    # Remove checkpoint files once the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Load time used when a job is run without one, so reruns produce equal rows.
DEFAULT_RUN_TIME = dt.datetime(2027, 1, 1, 0, 0, 0)


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and job outputs.

    Uses ``spark.ledgerlake.output.dir`` when set, else the cluster's
    ``spark.checkpoint.dir``, else a folder given to ``setCheckpointDir``. Only a
    local session with none of them gets a fresh private folder, recorded in the
    session. A session without a checkpoint folder gets one below the result.
    """
    conf, context = spark.conf, spark.sparkContext
    checkpoints = conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    folder = conf.get(OUTPUT_CONF, None) or checkpoints
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage before running ledgerlake jobs"
            )
        folder = tempfile.mkdtemp(prefix="ledgerlake-")
        conf.set(OUTPUT_CONF, folder)
    folder = folder.rstrip("/")
    if not checkpoints:
        context.setCheckpointDir(f"{folder}/checkpoints")
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Any executor can read the files, so losing one costs no earlier work.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def job_dir(spark: SparkSession, job: str) -> str:
    """Stable output folder of one job; reruns overwrite what it holds."""
    return f"{shared_dir(spark)}/ledgerlake/{job}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table on shared storage and continue from there.

    Does what ``cut_lineage`` does in a fraction of the space, as tables are
    compressed by column. The table stays until someone removes it: it lies
    below ``job_dir`` for ``stored``, under the name and a random part.
    """
    path = f"{job_dir(df.sparkSession, 'stored')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_stamp(run_time: dt.datetime) -> str:
    """Snapshot partition value for a run, ``yyyyMMdd_HHmmss``."""
    return run_time.strftime("%Y%m%d_%H%M%S")
