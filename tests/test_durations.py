"""The forecast of ride durations on the table set with nulls and repeated keys."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.ml import PipelineModel

from pedalcast.operators import durations
from pedalcast.plans import planning
from pedalcast.plans.common import job_output
from test_cleaning import frame, ride
from test_planning import clean


def test_forecast_beats_the_mean_and_its_errors_follow_from_its_predictions(spark, odd_dir, clean):
    found = {(r.model, r.split): r for r in planning.predict_ride_duration(spark, odd_dir).collect()}
    written = {r.ride_id: r for r in spark.read.parquet(job_output(spark, odd_dir, "ride_duration_predictions")).collect()}
    split = {r.ride_id: "train" if int(hashlib.md5(f"42:{r.ride_id}".encode()).hexdigest()[:8], 16) % 10000 < 7000 else "test" for r in clean}
    labels = {r.ride_id: r.trip_duration_min for r in clean}
    assert {k: r.split for k, r in written.items()} == split
    learned = [labels[k] for k in split if split[k] == "train"]
    mean = sum(learned) / len(learned)
    assert found.keys() == {(m, s) for m in ("baseline", "forecast") for s in ("train", "test")}
    for (model, part), row in found.items():
        errors = [labels[k] - (mean if model == "baseline" else written[k].forecast) for k in split if split[k] == part]
        assert row.rides == len(errors)
        assert row.rmse == pytest.approx(math.sqrt(sum(e * e for e in errors) / len(errors)))
        assert row.mae == pytest.approx(sum(map(abs, errors)) / len(errors))
    assert found["forecast", "test"].rmse < found["baseline", "test"].rmse

    model = PipelineModel.load(job_output(spark, odd_dir, "models", "ride_duration"))
    unseen = frame(spark, [ride("new", None, None, start_name=None, rider="guest", rideable=None, start_lat="x")])
    rides = unseen.selectExpr("* except (started_at)", "timestamp'2026-02-01 08:00:00' as started_at", "0d as trip_duration_min")
    assert model.transform(durations.ride_features(rides)).first().prediction > 0
