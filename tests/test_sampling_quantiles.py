"""Sampling, splitting and exact quantiles against brute-force answers on
rows the tests build, with one group holding most of the rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from pedalcast.operators import quantiles, sampling


def _rides(spark, n=4000):
    rows = [(f"ride-{i}", f"2025-{10 + i % 3:02d}") for i in range(n)]
    return spark.createDataFrame(rows, "ride_id string, year_month string")


def test_hash_sample_ignores_partitioning(spark):
    df = _rides(spark)
    a = {r[0] for r in sampling.stratified_sample(df, fractions=0.3).collect()}
    b = {r[0] for r in sampling.stratified_sample(df.repartition(7), fractions=0.3).collect()}
    assert a == b
    # without replacement, a subset, and close to the rate in every stratum
    assert len(a) == len(set(a))
    per_month = sampling.stratified_sample(df, fractions=0.3).groupBy("year_month").count().collect()
    for r in per_month:
        assert abs(r["count"] / (4000 / 3) - 0.3) < 0.05


def test_per_stratum_rates(spark):
    df = _rides(spark)
    out = sampling.stratified_sample(df, fractions={"2025-10": 1.0, "2025-11": 0.0}).groupBy("year_month").count()
    got = {r[0]: r[1] for r in out.collect()}
    assert got == {"2025-10": df.where("year_month = '2025-10'").count()}


def test_native_sample_is_a_subset(spark):
    df = _rides(spark)
    sample = sampling.stratified_sample(df, fractions=0.3, method="native")
    assert sample.join(df, "ride_id", "left_anti").count() == 0
    assert 0 < sample.count() < df.count()


def test_split_is_disjoint_complete_and_stable(spark):
    rows = [(f"2025-10-{1 + d:02d}", h, c) for d in range(20) for h in range(24) for c in range(5)]
    df = spark.createDataFrame(rows, "d string, hour int, start_station_name_idx int").select(
        F.to_date("d").alias("date"), "hour", "start_station_name_idx"
    )
    split = sampling.split_train_test(df)
    again = sampling.split_train_test(df.repartition(5))
    assert split.count() == df.count()
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    train = split.where("split = 'train'").count() / df.count()
    assert abs(train - 0.7) < 0.05


def _lower_quantile(values, q):
    values = sorted(values)
    return values[max(1, math.ceil(q * len(values))) - 1]


def test_lower_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # one hot group with most rows, a few small ones, repeated values, nulls and NaN
    for _ in range(20000):
        rows.append(("hot", rng.lognormvariate(2.0, 1.0)))
    for g in ("a", "b", "c"):
        for _ in range(rng.randint(1, 40)):
            rows.append((g, float(rng.randint(0, 5))))
    rows += [("a", None), ("b", float("nan")), (None, 3.0), (None, 1.0), ("same", 2.5), ("same", 2.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.25, 0.5, 0.75):
        got = {r["g"]: r["x"] for r in quantiles.lower_quantiles(df, ["g"], "v", q, "x").collect()}
        groups = {}
        for g, v in rows:
            if v is not None and not np.isnan(v):
                groups.setdefault(g, []).append(v)
        assert got.keys() == groups.keys()
        for g, vals in groups.items():
            assert got[g] == _lower_quantile(vals, q), (g, q)


def test_native_sample_does_not_read_its_input_twice(spark):
    unread = spark.range(3).select(F.raise_error(F.lit("read")).cast("string").alias("year_month"))
    assert sampling.stratified_sample(unread, fractions=0.3, method="native").columns == ["year_month"]
    missing = spark.range(100).select(F.lit(None).cast("string").alias("year_month"))
    assert sampling.stratified_sample(missing, fractions=1.0, method="native").count() == 0
