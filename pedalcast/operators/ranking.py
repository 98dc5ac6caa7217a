"""Top-k helpers shared by the analyses.

``top_k`` is an ``orderBy().limit()``, which Spark plans as a per-task top-k
followed by one small merge (TakeOrderedAndProject): nothing but k rows per
task crosses the network. Rank numbers are assigned after the limit, so the
window that numbers them sees only k rows. ``top_k_per_group`` filters on
``row_number``; Spark inserts a group limit before the shuffle as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k when ``rank_col`` is set."""
    limited = df.orderBy(*order).limit(k)
    if rank_col is None:
        return limited
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group, k: int, order, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def best_per_group(df: DataFrame, group, order_fields, payload) -> DataFrame:
    """One row per group: the least by ``order_fields`` (a list of Columns,
    ascending). Runs as a partial ``min`` over a struct, not a window.

    ``payload`` is a list of column names returned alongside.
    """
    key = F.struct(*[f.alias(f"_o{i}") for i, f in enumerate(order_fields)], *[F.col(p).alias(p) for p in payload])
    out = df.groupBy(*group).agg(F.min(key).alias("_best"))
    return out.select(*group, *[F.col("_best")[p].alias(p) for p in payload])
