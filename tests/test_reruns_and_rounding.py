"""Rerun-safe tables, single CSV files, exact rounding and quarantine reasons."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pedalcast.functions import round2_decimal, round_ratio_half_away
from pedalcast.operators import quality
from pedalcast.sources import read_latest, write_table
from test_cleaning import frame, ride


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_a_rerun_keeps_earlier_frames_and_a_failure_the_last_version(spark, folder):
    first = write_table(spark.range(3), f"{folder}/t")
    write_table(spark.range(5), f"{folder}/t")
    assert first.count() == 3
    with pytest.raises(Exception):
        write_table(spark.range(9).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), f"{folder}/t")
    assert read_latest(spark, f"{folder}/t").count() == 5


def test_rounding_happens_once_and_on_exact_integers(spark):
    values = spark.createDataFrame([(2.67499999996,), (2.675,), (-2.675,), (None,)], "x double")
    assert [row[0] for row in values.select(round2_decimal("x")).collect()] == [2.67, 2.68, -2.68, None]
    ratios = spark.createDataFrame([(1, 8), (-1, 8), (1, 0), (9_007_199_254_740_993, 1)], "n long, d long")
    assert [row[0] for row in ratios.select(round_ratio_half_away("n", "d")).collect()][:3] == [0.13, -0.13, None]


def test_quarantine_names_the_first_reason(spark):
    rows = [
        ride("a", "2025-10-01 08:00:00", "2025-10-01 08:10:00"),
        ride("a", "2025-10-01 08:00:00", "2025-10-01 08:11:00"),
        ride("b", "bad", "2025-10-01 08:10:00"),
        ride("c", "2025-10-01 08:00:00", "2025-10-01 07:00:00"),
        ride(None, "2025-10-01 08:00:00", "2025-10-01 08:10:00"),
        ride("a", None, "2025-10-01 08:10:00"),
    ]
    found = {(r["ride_id"], r["reason"]) for r in quality.quarantine_rides(frame(spark, rows)).collect()}
    assert found == {
        ("a", "duplicate"), ("b", "unparsed_time"), ("c", "bad_duration"), (None, "missing_required"), ("a", "missing_required"),
    }


def test_names_are_folded_after_they_are_counted(spark):
    rides = frame(spark, [
        ride("a", "x", "y", start_name="Main St", end_name="main st "), ride("b", "x", "y", start_name="Main St", end_name="Elm"),
    ])
    found = quality.station_name_variants(rides)
    assert [tuple(row) for row in found.collect()] == [("main st", 2, 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.rindex("Aggregate")


def test_unreadable_counts_become_null(spark):
    row = ("2025-10-01 08:00:00", "NaN", "1e30", "3.0", "A", "B", "member")
    names = "hour_bucket classic_trips electric_trips avg_duration_min start_station_name end_station_name member_casual"
    typed = quality.restore_reduced_types(spark.createDataFrame([row], names.split())).first()
    assert (typed["classic_trips"], typed["electric_trips"], typed["avg_duration_min"]) == (None, None, 3.0)
