"""Modelling jobs read their input again when its files have changed."""

import shutil

from pyspark.sql import functions as F

from pedalcast.plans import modelling


def test_metrics_follow_replaced_facts(spark, small_dir, tmp_path):
    facts = spark.read.parquet(f"{small_dir}/hour_facts.parquet")
    folder, again = tmp_path / "live", tmp_path / "fresh"
    facts.write.parquet(str(folder / "hour_facts.parquet"))
    before = modelling.mean_baseline_metrics(spark, str(folder)).collect()

    changed = facts.withColumn("classic_trips", F.col("classic_trips") * 3 + F.col("hour"))
    changed.write.parquet(str(again / "hour_facts.parquet"))
    shutil.rmtree(folder / "hour_facts.parquet")
    shutil.copytree(again / "hour_facts.parquet", folder / "hour_facts.parquet")
    after = modelling.mean_baseline_metrics(spark, str(folder)).collect()
    assert after != before
    assert after == modelling.mean_baseline_metrics(spark, str(again)).collect()
