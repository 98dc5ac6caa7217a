"""Helpers shared by the jobs: input tables, output locations, reports."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from pedalcast.sources import read_table
from pedalcast.workspace import output_path

log = logging.getLogger("pedalcast")


def rides(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered ride rows, as landed."""
    return read_table(spark, folder, "rides")


def ride_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Re-delivered ride corrections, as landed."""
    return read_table(spark, folder, "ride_fixes")


def hour_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The published hourly fact table."""
    return read_table(spark, folder, "hour_facts")


def station_docks(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded dock counts of stations."""
    return read_table(spark, folder, "station_docks")


def weather(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the city's weather sensors."""
    return read_table(spark, folder, "weather")


def dataset_tag(folder: str) -> str:
    """A short, stable name for an input folder, used to keep the outputs of
    different inputs apart."""
    name = folder.rstrip("/").rsplit("/", 1)[-1] or "data"
    digest = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:8]
    return f"{name}-{digest}"


def job_output(spark: SparkSession, folder: str, *parts: str) -> str:
    """Where a job run on ``folder`` writes the output ``parts``."""
    return output_path(spark, dataset_tag(folder), *parts)


def report(name: str, df: DataFrame) -> list:
    """Log a small report (a handful of rows) and return its rows."""
    rows = df.collect()
    for r in rows:
        log.info("%s: %s", name, r.asDict())
    return rows
