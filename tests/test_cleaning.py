"""The cleaner, the fix merge and the quality reports on small hand-made
rides, including blank text, tabs, repeated ids, unreadable times, zone
offsets and out-of-range durations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from pedalcast.functions.times import RIDE_TIME_PATTERN, parse_ride_time
from pedalcast.operators import cleaning, quality
from pedalcast.schemas import RIDE_COLUMNS

FILE_COLUMNS = RIDE_COLUMNS + ["source_file", "file_modified_at"]
LANDED = dt.datetime(2025, 11, 2, 3, 0, 0)


def ride(ride_id, start, end, start_name="A", end_name="B", rider="member", rideable="classic_bike",
         source="tripdata_202510_000_1.csv", landed=LANDED, **other):
    values = dict(
        ride_id=ride_id, rideable_type=rideable, started_at=start, ended_at=end,
        start_station_name=start_name, start_station_id="s1", end_station_name=end_name,
        end_station_id="s2", start_lat="40.7", start_lng="-74.0", end_lat="40.8", end_lng="-73.9",
        member_casual=rider, source_file=source, file_modified_at=landed,
    )
    values.update(other)
    return values


def frame(spark, rows):
    schema = ", ".join(f"{c} string" for c in RIDE_COLUMNS) + ", source_file string, file_modified_at timestamp"
    return spark.createDataFrame([Row(**{c: r[c] for c in FILE_COLUMNS}) for r in rows], schema)


def test_clean_rides_steps(spark):
    rows = [
        # plain ride, 10 minutes
        ride("r1", "2025-10-01 08:00:00", "2025-10-01 08:10:00"),
        # padded with spaces and a tab; rider type in upper case
        ride(" r2\t", "2025-10-01T09:00:00.5", "2025-10-01 09:30:00Z", rider=" MEMBER "),
        # offset applied: 10:00+02:00 is 08:00 UTC
        ride("r3", "2025-10-01 10:00:00+02:00", "2025-10-01 08:45:00", rider=None),
        # missing end station (blank): dropped
        ride("r4", "2025-10-01 08:00:00", "2025-10-01 08:10:00", end_name="  "),
        # unreadable start: dropped
        ride("r5", "10/01/2025 08:00", "2025-10-01 08:10:00"),
        # impossible date: dropped
        ride("r6", "2025-02-30 08:00:00", "2025-02-30 08:10:00"),
        # zero and over-a-day durations: dropped
        ride("r7", "2025-10-01 08:00:00", "2025-10-01 08:00:00"),
        ride("r8", "2025-10-01 08:00:00", "2025-10-02 08:00:00"),
        # repeated id: the least row by the other columns wins (classic < electric)
        ride("r9", "2025-10-01 12:00:00", "2025-10-01 12:20:00", rideable="electric_bike"),
        ride("r9", "2025-10-01 12:00:00", "2025-10-01 12:05:00", rideable="classic_bike"),
        ride("r10", "2025-10-01 07:00:00", "2025-10-01 07:30:00", rider="casual"),
    ]
    out = {r["ride_id"]: r for r in cleaning.clean_rides(frame(spark, rows)).collect()}
    assert sorted(out) == ["r1", "r10", "r2", "r3", "r9"]
    assert out["r1"]["trip_duration_min"] == 10.0
    assert out["r2"]["member_casual"] == "member"
    assert out["r2"]["started_at"] == dt.datetime(2025, 10, 1, 9, 0, 0, 500000)
    # fractions are cut to whole seconds before the duration is taken
    assert out["r2"]["trip_duration_min"] == 30.0
    # the missing rider type takes the most frequent value
    assert out["r3"]["member_casual"] == "member"
    assert out["r3"]["started_at"] == dt.datetime(2025, 10, 1, 8, 0, 0)
    assert out["r3"]["trip_duration_min"] == 45.0
    assert out["r9"]["rideable_type"] == "classic_bike"
    assert out["r9"]["trip_duration_min"] == 5.0


def test_stage_counts_never_increase(spark):
    rows = [
        ride("a", "2025-10-01 08:00:00", "2025-10-01 08:10:00"),
        ride("a", "2025-10-01 08:00:00", "2025-10-01 08:10:00"),
        ride("b", "bad", "2025-10-01 08:10:00"),
        ride("c", "2025-10-01 08:00:00", "2025-10-01 07:00:00"),
        ride(None, "2025-10-01 08:00:00", "2025-10-01 08:10:00"),
        ride("d", "2025-09-30 08:00:00", "2025-09-30 08:10:00"),
    ]
    stages = quality.cleaning_stage_counts(frame(spark, rows)).orderBy("stage_no").collect()
    counts = [r["row_count"] for r in stages]
    assert [r["stage"] for r in stages] == ["input", "required_columns", "deduplication", "parsing", "duration", "period"]
    assert counts == [6, 5, 4, 3, 2, 1]
    assert sum(r["removed"] for r in stages) == counts[0] - counts[-1]


def test_quarantine_and_clean_partition_the_input(spark):
    rows = [
        ride("a", "2025-10-01 08:00:00", "2025-10-01 08:10:00"),
        ride("a", "2025-10-01 08:00:00", "2025-10-01 08:11:00"),
        ride("b", "bad", "2025-10-01 08:10:00"),
        ride("c", "2025-10-01 08:00:00", "2025-10-01 07:00:00"),
        ride("d", "2025-10-01 08:00:00", "2025-10-01 08:10:00", start_name=None),
    ]
    raw = frame(spark, rows)
    kept = cleaning.clean_rides(raw).count()
    quarantined = quality.quarantine_rides(raw)
    assert kept + quarantined.count() == len(rows)
    assert quarantined.where("reason IS NULL").count() == 0


def test_time_with_a_newline_is_invalid(spark):
    df = spark.createDataFrame([("2025-10-01T08:00:00Z",), ("2025-10-01T08:00:00Z\n",)], "t string")
    assert [row[0] is None for row in df.select(parse_ride_time("t")).collect()] == [False, True]


def optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_each_time_is_parsed_once_per_ride(spark):
    rides = cleaning.clean_deduplicated(frame(spark, [ride("1", "2025-10-01 08:05:00", "2025-10-01 08:10:00")]))
    assert optimized_plan(rides).count(RIDE_TIME_PATTERN) == 2


def test_only_rows_of_repeated_ids_are_compared(spark):
    once, twice = ride("1", "a", "b"), ride("2", "a", "b")
    found = quality.duplicate_ride_report(frame(spark, [once, twice, twice]))
    plan = optimized_plan(found)
    assert plan.index("Expand") < plan.index("Join")
    assert [tuple(r) for r in found.collect()] == [("2", 2, 1, 1)]


def test_strict_stages_are_counted_while_the_rides_are_written(spark):
    rows = [
        ride("1", "2025-10-01 08:00:00", "2025-10-01 08:10:00"),
        ride("1", "2025-10-01 08:00:00", "2025-10-01 08:10:00"),
        ride("2", "never", "2025-10-01 08:10:00"),
        ride("3", "2025-10-01 08:00:00", "2025-10-01 08:00:00"),
        ride("4", "2025-10-01 08:00:00", "2025-10-01 08:10:00", rider=None),
    ]
    for given, left in ((rows, [5, 4, 3, 2, 1]), ([], [0, 0, 0, 0, 0])):
        clean, counts = cleaning.clean_rides_strict_counted(frame(spark, given))
        assert [r.ride_id for r in clean.collect()] == ["1"][: len(given)]
        stages = cleaning.strict_stage_counts(spark, len(given), counts.get).orderBy("stage_no").collect()
        assert [r.row_count for r in stages] == left
