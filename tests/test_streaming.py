"""The ride stream on files made up here, stopped and started again."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F

from pedalcast.streaming import stream_clean_rides, stream_station_hour_departures
from pedalcast.streaming.ingest import _on_every_core
from test_cleaning import frame, ride


def land(spark, folder, rows):
    frame(spark, rows).withColumn("file_modified_at", F.to_timestamp_ntz("file_modified_at")).coalesce(1).write.mode("append").parquet(folder)


def test_a_restart_neither_loses_nor_repeats_rides(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, work = f"{root}/landing", f"{root}/work"
    land(spark, landing, [
        ride("1", "2025-10-01 08:05:00", "2025-10-01 08:10:00"),
        ride("1", "2025-10-01 08:05:00", "2025-10-01 08:10:00"),
        ride("2", "2025-10-01 08:59:59", "2025-10-01 09:10:00", start_name=" A\t"),
        ride("3", "never", "2025-10-01 09:10:00"),
        ride(None, "2025-10-01 08:05:00", "2025-10-01 08:10:00"),
    ])

    def departures():
        found = stream_station_hour_departures(spark, landing, work).collect()
        assert len({(r.hour_start, r.start_station_name) for r in found}) == len(found)
        return {(r.hour_start.hour, r.start_station_name): r.departures for r in found}

    assert departures() == {(8, "A"): 2}
    assert departures() == {(8, "A"): 2}
    land(spark, landing, [
        ride("2", "2025-10-01 10:00:00", "2025-10-01 10:10:00"),
        ride("3", "2025-10-01 08:30:00", "2025-10-01 09:10:00"),
        ride("4", "2025-10-01 09:00:00", "2025-10-01 09:10:00", start_name="C"),
    ])
    assert departures() == {(8, "A"): 3, (9, "C"): 1}
    assert spark.read.parquet(f"{work}/departures").count() == 2
    rides = stream_clean_rides(spark, landing, work)
    assert sorted(r.ride_id for r in rides.collect()) == ["1", "2", "3", "4"]
    assert spark.read.parquet(f"{work}/quarantine/batch-*").count() == 2


def test_a_file_that_cannot_be_split_is_checked_on_every_core(spark):
    rows = frame(spark, [ride(str(n), "2025-10-01 08:05:00", "2025-10-01 08:10:00") for n in range(100)]).coalesce(1)
    dealt = _on_every_core(rows)
    assert dealt.rdd.getNumPartitions() >= min(2, spark.sparkContext.defaultParallelism)
    assert sorted(r.ride_id for r in dealt.collect()) == sorted(str(n) for n in range(100))


def test_small_files_are_taken_together_and_the_first_delivery_wins(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for day, start in ((3, "A"), (2, "B"), (4, "C")):
        land(spark, f"{root}/landing", [
            ride("1", "2025-10-01 08:05:00", "2025-10-01 08:10:00", start_name=start, landed=dt.datetime(2025, 11, day)),
        ])
    rides = stream_clean_rides(spark, f"{root}/landing", f"{root}/work").collect()
    assert [r.start_station_name for r in rides] == ["B"]
    assert len(glob.glob(f"{root}/work/clean_rides/batch-*")) == 1
