"""The next-day forecast: one row per origin code and hour of the day after
the last fact date, each equal to the chosen model applied by hand to the
feature vector built from the code, the hour, the date and the incoming-trips
value of the code."""

from __future__ import annotations

import datetime

import pytest
from pyspark.ml.linalg import Vectors

from pedalcast.operators import features as feat
from pedalcast.plans import modelling
from pedalcast.plans.common import hour_facts


@pytest.fixture(scope="module")
def forecast(spark, small_dir):
    return modelling.forecast_next_day_demand(spark, small_dir).toPandas()


def test_every_code_and_hour_of_the_next_day(spark, small_dir, forecast):
    labels = feat.station_hour_demand(hour_facts(spark, small_dir)).toPandas()
    codes = set(labels["start_station_name_idx"].dropna().astype(int))
    last = max(labels["date"])
    assert set(forecast["date"]) == {last + datetime.timedelta(days=1)}
    assert len(forecast) == 24 * len(codes)
    pairs = set(zip(forecast["start_station_name_idx"].astype(int), forecast["hour"].astype(int)))
    assert pairs == {(c, h) for c in codes for h in range(24)}
    assert forecast["start_station_name"].notna().all()
    assert (forecast["predicted_demand"] >= 0).all()


def test_predictions_equal_the_model_applied_by_hand(spark, small_dir, forecast):
    best = modelling.best_model_name(spark, small_dir, "corrected")
    rf, gbt, _ = modelling.fitted_models(spark, small_dir, "corrected")
    model = rf if best == "rf" else gbt
    assert set(forecast["model"]) == {best}
    incoming = {
        int(r["start_station_name_idx"]): r["avg_incoming_trips"]
        for r in modelling.avg_incoming_trips_corrected(spark, small_dir).collect()
    }
    for row in forecast.itertuples(index=False):
        dow = (row.date.isoweekday() % 7) + 1
        slots = [1.0 if j == dow else 0.0 for j in range(8)]
        vector = [float(row.hour), float(row.start_station_name_idx)] + slots
        vector += [1.0 if dow in (1, 7) else 0.0, incoming.get(int(row.start_station_name_idx), 0.0)]
        expected = max(model.predict(Vectors.dense(vector)), 0.0)
        assert row.predicted_demand == pytest.approx(expected, abs=1e-9)
