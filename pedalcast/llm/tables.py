"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pedalcast.sources import write_table
from pedalcast.workspace import output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its own tasks only, and each use sees the same rows.
    """
    return write_table(df, output_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
