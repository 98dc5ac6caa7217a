"""Where jobs keep their outputs and lineage cuts.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), so outputs and checkpoints survive the loss of any
executor. A cluster without that setting is refused. Only a session on a single
machine falls back to that machine's temporary folder.
"""

from __future__ import annotations

import os
import posixpath
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    On a cluster the setting is required. A single-machine session
    (``local`` master) without it gets a per-application folder under the
    machine's temporary directory, since there every task runs on that
    machine.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a shared folder "
                "(for example an object store or HDFS path) before running jobs"
            )
        value = os.path.join(tempfile.gettempdir(), f"pedalcast-{sc.applicationId}")
        os.makedirs(value, exist_ok=True)
        sc.setCheckpointDir(value)
        value = sc.getCheckpointDir() or value
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the RDD checkpoint folder follow the session setting."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. output_path(spark, 'facts')."""
    return posixpath.join(shared_dir(spark), "pedalcast", *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder.

    Used where a long plan is reused by several actions (model fitting), so a
    lost executor recomputes from the checkpoint rather than from the sources.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
