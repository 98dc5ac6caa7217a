"""Stratified sampling and train/test splitting.

The default method is a key hash (see ``pedalcast.functions.hashing``): a
row's outcome depends only on its key and the seed, so it survives
repartitioning, retries after executor loss and reruns. The engine's own
seeded samplers (``sampleBy``, ``randomSplit``) are offered as
``method="native"``; their rows change when partitioning changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions import hash_sampled

DEFAULT_FRACTION = 0.30
DEFAULT_SEED = 42
DEFAULT_TRAIN_FRACTION = 0.7


def strata_fractions(df: DataFrame, column: str = "year_month", fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """The strata present in ``df`` with the same sampling rate for each."""
    return df.select(column).distinct().withColumn("fraction", F.lit(float(fraction)))


def _fraction_column(column: str, fractions):
    """A per-row fraction from a float or a {stratum: fraction} mapping."""
    if isinstance(fractions, dict):
        expr = F.lit(0.0)
        for stratum, fraction in sorted(fractions.items()):
            expr = F.when(F.col(column) == F.lit(stratum), F.lit(float(fraction))).otherwise(expr)
        return expr
    return None


def stratified_sample(
    df: DataFrame,
    column: str = "year_month",
    fractions=DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str = "ride_id",
    method: str = "hash",
) -> DataFrame:
    """Bernoulli sample per stratum, without replacement.

    ``fractions`` is one rate for every stratum or a {stratum: rate} mapping
    (strata not listed get 0). With ``method="hash"`` a row is kept when the
    MD5 bucket of '<seed>:<key>' is below round(rate * 10000). With
    ``method="native"`` Spark's ``sampleBy`` draws the sample. One rate for every
    stratum needs no list of them, so ``df`` is computed once.
    """
    if method == "native":
        if not isinstance(fractions, dict):
            return df.stat.sampleBy(F.when(F.col(column).isNotNull(), 1), {1: float(fractions)}, seed)
        return df.stat.sampleBy(column, fractions, seed)
    if method != "hash":
        raise ValueError(f"unknown sampling method {method!r}")
    rate = _fraction_column(column, fractions)
    return df.where(hash_sampled(seed, key, rate if rate is not None else fractions))


def station_hour_key(date="date", hour="hour", code="start_station_name_idx"):
    """Text key 'yyyy-MM-dd:hour:code' of a station-hour."""
    return F.concat_ws(
        ":",
        F.date_format(F.col(date), "yyyy-MM-dd"),
        F.col(hour).cast("string"),
        F.col(code).cast("string"),
    )


def split_train_test(
    df: DataFrame,
    train: float = DEFAULT_TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    key=None,
    method: str = "hash",
) -> DataFrame:
    """Add ``split`` = 'train' or 'test' to every row.

    With ``method="hash"`` the key (default: the station-hour key) decides,
    so train and test are disjoint, complete and independent of other rows.
    With ``method="native"`` Spark's ``randomSplit`` assigns the parts.
    """
    if method == "native":
        parts = df.randomSplit([train, 1.0 - train], seed)
        return parts[0].withColumn("split", F.lit("train")).unionByName(parts[1].withColumn("split", F.lit("test")))
    if method != "hash":
        raise ValueError(f"unknown split method {method!r}")
    key = station_hour_key() if key is None else key
    return df.withColumn("split", F.when(hash_sampled(seed, key, train), F.lit("train")).otherwise(F.lit("test")))


def split_sizes(split: DataFrame) -> DataFrame:
    """Rows per part of a split."""
    return split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
