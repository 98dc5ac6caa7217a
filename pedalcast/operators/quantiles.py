"""Exact lower quantiles per group without gathering a group in one place.

``percentile_disc`` keeps every distinct value of a group in one aggregation
buffer, which does not scale when a group holds a large share of the rows.
This module finds the exact lower quantile (the smallest value with at least
the fraction q of the group's values at or below it) by repeated narrowing:
each round one aggregate counts the values of each group in ``BUCKETS``
equal-width buckets over the group's current interval (a partial aggregate,
so only bucket counts cross the shuffle), and a running sum over those counts
picks the bucket holding the wanted rank, which becomes the next interval.
The per-group state lives in a small DataFrame checkpointed each round; adaptive
execution broadcasts it to the scan when its measured size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.workspace import cut_lineage

BUCKETS = 4096
MAX_ROUNDS = 64


def _narrow(data: DataFrame, active: DataFrame, keys) -> DataFrame:
    """One round: the bucket of each active group that holds its rank."""
    side = active.select(*[F.col(k).alias(f"_s{k}") for k in keys], "_rank", "_lo", "_hi")
    on = reduce(lambda a, b: a & b, [data[k].eqNullSafe(side[f"_s{k}"]) for k in keys])
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(BUCKETS))
    bucket = F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(BUCKETS - 1)).cast("int")
    counts = (
        data.join(side, on, "inner")
        .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        .groupBy(*keys, "_rank", bucket.alias("_b"))
        .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))
    )
    running = F.sum("_c").over(
        Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    picked = counts.withColumn("_cum", running).where(
        (F.col("_cum") - F.col("_c") < F.col("_rank")) & (F.col("_cum") >= F.col("_rank"))
    )
    return picked.select(
        *keys,
        (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_rank"),
        F.col("_bmin").alias("_lo"),
        F.col("_bmax").alias("_hi"),
    )


def lower_quantiles(df: DataFrame, group, value: str, q: float, alias: str) -> DataFrame:
    """Exact lower ``q``-quantile of ``value`` per ``group`` (nulls and NaN ignored).

    Returns ``group + [alias]``. Runs a few aggregate jobs eagerly; each
    shuffles only bucket counts, and no group's values meet in one task.
    """
    group = list(group)
    keys = [f"_k{i}" for i in range(len(group))]
    data = df.select(
        *[F.col(g).alias(k) for g, k in zip(group, keys)], F.col(value).cast("double").alias("_v")
    ).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    state = data.groupBy(*keys).agg(
        F.greatest(F.lit(1), F.ceil(F.lit(float(q)) * F.count(F.lit(1)))).cast("long").alias("_rank"),
        F.min("_v").alias("_lo"),
        F.max("_v").alias("_hi"),
    )
    answers = []
    for _ in range(MAX_ROUNDS + 1):
        state = cut_lineage(state)
        answers.append(state.where(F.col("_lo") == F.col("_hi")).select(*keys, F.col("_lo").alias("_q")))
        active = state.where(F.col("_lo") < F.col("_hi"))
        if active.isEmpty():
            break
        state = _narrow(data, active, keys)
    else:
        raise RuntimeError("quantile selection did not converge")
    result = reduce(DataFrame.unionByName, answers)
    return result.select(*[F.col(k).alias(g) for k, g in zip(keys, group)], F.col("_q").alias(alias))
