"""Parquet tables in a folder, one sub-path per table name."""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; column pruning and filter pushdown
    reach the Parquet scan because nothing here touches the columns."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write a new version of the Parquet table at ``path`` and return a frame
    reading it back.

    Each call writes a folder of its own below ``path``, in parallel, one file
    per task. ``read_latest`` takes the newest finished one, so a rerun replaces
    the table, frames of earlier versions still read, and a write that fails
    leaves the last good version in place. Old versions stay until whoever owns
    the folder removes them. Reading back cuts the lineage for later steps.
    """
    version = posixpath.join(path, f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return df.sparkSession.read.parquet(version)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path``, which any Parquet reader can open.

    The rows are written as a version of their own under ``<path>.versions``
    first. The returned frame reads that version, so it stays valid when a later
    run replaces the table, and a run that fails before its version is complete
    leaves the published table as it was. A folder that holds something else
    than a published table is refused.
    """
    versions = f"{path.rstrip('/')}.versions"
    jvm = df.sparkSession._jvm.org.apache.hadoop.fs
    target = jvm.Path(path)
    files = target.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    if files.exists(target) and not files.exists(jvm.Path(versions)):
        raise FileExistsError(f"{path} holds no table published before")
    version = write_table(df, versions)
    version.write.mode("overwrite").parquet(path)
    return version


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest finished version of a table that ``write_table`` wrote."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, "version-*", "_SUCCESS"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    versions = sorted(status.getPath().getParent().toString() for status in found or [])
    if not versions:
        raise FileNotFoundError(f"no finished version of a table at {path}")
    return spark.read.parquet(versions[-1])
