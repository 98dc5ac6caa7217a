"""Demand-model jobs: labels, split, features, baseline, forest, boosted
trees, metrics and the chosen model.

``compat`` runs the original modelling job, feature flaws included;
``corrected`` uses the leakage-free incoming-trips feature. The feature
table of each variant is written once per input folder and read back, so the
many passes of tree training start from Parquet rather than from the whole
preparation lineage. Fitted models are saved under the job's output folder
and kept for scoring within the session.
"""

from __future__ import annotations

import os
import threading

from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators import features as feat
from pedalcast.operators import models, sampling
from pedalcast.plans.common import hour_facts, job_output, report
from pedalcast.sources import publish_table, write_table
from pedalcast.workspace import ensure_checkpoint_dir

SPLIT_SEED = 42
TRAIN_FRACTION = 0.7

_lock = threading.RLock()
_fitted: dict = {}
_features: dict = {}


def station_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    """The label table: demand per date, hour and origin code; written."""
    labels = feat.station_hour_demand(hour_facts(spark, folder))
    return write_table(labels, job_output(spark, folder, "station_hour_demand"))


def route_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per date, hour and coded route."""
    return feat.route_hour_demand(hour_facts(spark, folder))


def demand_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, approximate quartiles, max and mean of the label."""
    return feat.demand_summary(feat.station_hour_demand(hour_facts(spark, folder)))


def _split(spark: SparkSession, folder: str) -> DataFrame:
    labels = feat.station_hour_demand(hour_facts(spark, folder))
    return sampling.split_train_test(labels, TRAIN_FRACTION, SPLIT_SEED)


def split_station_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 70/30 split of station-hours (key hash, seed 42);
    reports the size of each part."""
    split = write_table(_split(spark, folder), job_output(spark, folder, "station_hour_split"))
    report("split_sizes", sampling.split_sizes(split))
    return split.select(
        "date", "hour", "start_station_name_idx", "day_of_week", "is_weekend", "total_demand", "split"
    )


def native_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """70/30 split of station-hours by Spark's seeded ``randomSplit``."""
    labels = feat.station_hour_demand(hour_facts(spark, folder))
    return sampling.split_train_test(labels, TRAIN_FRACTION, SPLIT_SEED, method="native")


def _incoming(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    facts = hour_facts(spark, folder)
    routes = feat.route_hour_demand(facts)
    split = _split(spark, folder)
    if mode == "compat":
        return feat.avg_incoming_trips(routes, split)
    return feat.avg_incoming_trips_corrected(routes, split, facts)


def avg_incoming_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The original incoming-trips feature per destination code."""
    return _incoming(spark, folder, "compat")


def avg_incoming_trips_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected incoming-trips feature per origin code."""
    return _incoming(spark, folder, "corrected")


def _session_key(spark: SparkSession, folder: str, mode: str):
    place = os.path.abspath(folder) if "://" not in folder else folder
    return (spark.sparkContext.applicationId, place, mode, _input_version(spark, folder))


def _input_version(spark: SparkSession, folder: str) -> str:
    """A mark of the fact table's files, which changes when any is replaced."""
    files = hour_facts(spark, folder).select("_metadata").select("_metadata.*")
    files = files.select("file_path", "file_size", "file_modification_time").distinct()
    mark = files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return format(int(mark or 0) % (1 << 64), "016x")


def feature_table(spark: SparkSession, folder: str, mode: str = "compat") -> DataFrame:
    """The model input table of a variant, written and read back.

    Written once per session and version of the input files: the fitted models
    and the baseline read the same files, so a later call must not overwrite
    them. New input gets a table of its own.
    """
    key = _session_key(spark, folder, mode)
    with _lock:
        if key not in _features:
            table = feat.feature_table(_split(spark, folder), _incoming(spark, folder, mode), mode)
            _features[key] = write_table(table, job_output(spark, folder, f"features_{mode}", key[-1]))
        return _features[key]


def demand_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Model inputs per station-hour, original feature variant."""
    return feature_table(spark, folder, "compat")


def mean_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of the training-mean baseline."""
    return models.mean_baseline_metrics(feature_table(spark, folder, "compat"))


def fitted_model(spark: SparkSession, folder: str, kind: str, mode: str = "compat"):
    """The forest (``rf``) or boosted trees (``gbt``) of a variant, with the
    feature table it was trained on.

    Trained once per session and version of the input files, saved under the job output
    folder, and reused by the scoring, importance and comparison jobs.
    """
    key = (kind,) + _session_key(spark, folder, mode)
    with _lock:
        if key in _fitted:
            return _fitted[key]
        ensure_checkpoint_dir(spark)
        table = feature_table(spark, folder, mode)
        train = table.where(F.col("split") == "train")
        if kind == "rf":
            model = models.fit_random_forest(train, **models.RF_PARAMS)
        else:
            model = models.fit_boosted_trees(train, **models.GBT_PARAMS)
        model.write().overwrite().save(job_output(spark, folder, "models", mode, kind))
        _fitted[key] = (model, table)
        return _fitted[key]


def fitted_models(spark: SparkSession, folder: str, mode: str = "compat"):
    """Both fitted models of a variant and their feature table."""
    rf, table = fitted_model(spark, folder, "rf", mode)
    gbt, _ = fitted_model(spark, folder, "gbt", mode)
    return rf, gbt, table


def load_models(spark: SparkSession, folder: str, mode: str = "compat"):
    """Load the saved forest and boosted trees of a variant."""
    rf = RandomForestRegressionModel.load(job_output(spark, folder, "models", mode, "rf"))
    gbt = GBTRegressionModel.load(job_output(spark, folder, "models", mode, "gbt"))
    return rf, gbt


def _scored(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    rf, gbt, table = fitted_models(spark, folder, mode)
    return models.predict_demand(rf, table, "rf").unionByName(models.predict_demand(gbt, table, "gbt"))


def fit_random_forest_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forest train and test error."""
    rf, table = fitted_model(spark, folder, "rf", "compat")
    return models.model_metrics(models.predict_demand(rf, table, "rf"))


def fit_boosted_trees_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-trees train and test error."""
    gbt, table = fitted_model(spark, folder, "gbt", "compat")
    return models.model_metrics(models.predict_demand(gbt, table, "gbt"))


def demand_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Feature importances of both models under their slot names."""
    rf, gbt, _ = fitted_models(spark, folder, "compat")
    return models.feature_importances(rf, "rf", spark).unionByName(models.feature_importances(gbt, "gbt", spark))


def score_station_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of each model for every station-hour."""
    return _scored(spark, folder, "compat")


def _all_metrics(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    key = ("scored",) + _session_key(spark, folder, mode)
    with _lock:
        if key not in _features:
            _features[key] = write_table(_scored(spark, folder, mode), job_output(spark, folder, f"scored_{mode}", key[-1]))
        scored = _features[key]
    fitted = models.model_metrics(scored)
    baseline = models.mean_baseline_metrics(feature_table(spark, folder, mode))
    return fitted.unionByName(baseline), scored


def compare_demand_models(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of forest, boosted trees and baseline, best marked."""
    metrics, _ = _all_metrics(spark, folder, "compat")
    return models.choose_best(metrics.where(F.col("split") == "test"))


def best_model_name(spark: SparkSession, folder: str, mode: str = "corrected") -> str:
    """'rf' or 'gbt': the variant's model with the higher test R-squared."""
    metrics, _ = _all_metrics(spark, folder, mode)
    return models.choose_best(metrics.where(F.col("split") == "test")).where("is_best").select("model").first()["model"]


def forecast_next_day_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Demand forecast for every origin station and hour of the day after
    the last fact date, from the better of the leakage-free models.

    The incoming-trips feature comes from the training station-hours, as in
    fitting; station names are attached through the fact table's codes.
    """
    mode = "corrected"
    best = best_model_name(spark, folder, mode)
    rf, gbt, _ = fitted_models(spark, folder, mode)
    facts = hour_facts(spark, folder)
    rows = feat.next_day_station_hours(feat.station_hour_demand(facts))
    features = feat.feature_table(rows, _incoming(spark, folder, mode), mode)
    forecast = models.forecast_demand(rf if best == "rf" else gbt, features, best)
    names = (
        facts.where(F.col("start_station_name_idx").isNotNull())
        .groupBy("start_station_name_idx")
        .agg(F.min("start_station_name").alias("start_station_name"))
    )
    named = forecast.join(names, "start_station_name_idx", "left")
    return named.select("date", "hour", "start_station_name_idx", "start_station_name", "model", "predicted_demand")


def _train_job(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    metrics, scored = _all_metrics(spark, folder, mode)
    metrics = spark.createDataFrame(metrics.collect(), metrics.schema)
    tests = models.choose_best(metrics.where(F.col("split") == "test"))
    best = tests.where("is_best").select("model").first()["model"]
    out = metrics.withColumn("is_best", F.col("model") == F.lit(best)).orderBy("model", F.desc("split"))
    models.write_metrics(out, job_output(spark, folder, f"model_metrics_{mode}"))
    rf, gbt, _ = fitted_models(spark, folder, mode)
    importances = models.feature_importances(rf, "rf", spark).unionByName(models.feature_importances(gbt, "gbt", spark))
    publish_table(importances, job_output(spark, folder, f"feature_importances_{mode}"))
    if mode == "compat":
        best_scores = scored.where(F.col("model") == best)
        publish_table(models.sample_predictions(best_scores, 15), job_output(spark, folder, "best_model_predictions"))
    return out


def train_demand_models(spark: SparkSession, folder: str) -> DataFrame:
    """The whole modelling job with the original features."""
    return _train_job(spark, folder, "compat")


def train_demand_models_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The whole modelling job with the corrected incoming-trips feature."""
    return _train_job(spark, folder, "corrected")
