"""Demand models on the smallest table set: forest held-out error below the
training-mean baseline, metrics consistent with the predictions, and a
single best model chosen."""

from __future__ import annotations

import math

import pytest
from pedalcast.plans import modelling


@pytest.fixture(scope="module")
def metrics(spark, small_dir):
    return {(r["model"], r["split"]): r for r in modelling.train_demand_models_corrected(spark, small_dir).collect()}


def test_split_is_seventy_thirty_and_complete(spark, small_dir):
    split = modelling._split(spark, small_dir)
    labels = modelling.station_hour_demand(spark, small_dir)
    assert split.count() == labels.count()
    share = split.where("split = 'train'").count() / split.count()
    assert abs(share - 0.7) < 0.05


def test_forest_beats_baseline_on_held_out_rows(metrics):
    assert metrics[("rf", "test")]["rmse"] < metrics[("baseline", "test")]["rmse"]


def test_one_best_model_and_never_the_baseline(metrics):
    best = [k for k, r in metrics.items() if r["is_best"]]
    assert {m for m, _ in best} in ({"rf"}, {"gbt"})
    assert not metrics[("baseline", "test")]["is_best"]


def test_metrics_agree_with_predictions(spark, small_dir):
    scored = modelling.score_station_hours(spark, small_dir).where("model = 'rf' AND split = 'test'").toPandas()
    reported = {r["split"]: r for r in modelling.fit_random_forest_demand(spark, small_dir).collect()}["test"]
    err = scored["total_demand"] - scored["prediction"]
    assert math.isclose(reported["rmse"], math.sqrt((err**2).mean()), rel_tol=1e-9)
    assert math.isclose(reported["mae"], err.abs().mean(), rel_tol=1e-9)
    centred = scored["total_demand"] - scored["total_demand"].mean()
    assert math.isclose(reported["r2"], 1 - (err**2).sum() / (centred**2).sum(), rel_tol=1e-9)


def test_importances_cover_both_models(spark, small_dir):
    rows = modelling.demand_feature_importances(spark, small_dir).collect()
    for model in ("rf", "gbt"):
        total = sum(r["importance"] for r in rows if r["model"] == model)
        assert math.isclose(total, 1.0, rel_tol=1e-6)
