"""Planning jobs against plain Python, on the table set with nulls, repeated
rows and repeated keys and on a few rows made up here."""

from __future__ import annotations

import math
import re
import tempfile
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from frames import same_rows
from pedalcast.operators import cleaning, profiles
from pedalcast.plans import planning, preparation
from pedalcast.plans.common import hour_facts, job_output, rides, station_docks, weather
from pedalcast.sources import publish_table
from test_cleaning import frame, ride


@pytest.fixture(scope="module")
def clean(spark, odd_dir):
    return cleaning.clean_rides(rides(spark, odd_dir)).collect()


def fold(name):
    return None if name is None else unicodedata.normalize("NFC", name).strip().lower()


def valid(name):
    return name is not None and name.strip() != "" and name.strip().lower() != "unknown"


def test_dock_needs(spark, odd_dir, clean):
    events = defaultdict(Counter)
    for r in clean:
        for name, at, change in ((r.start_station_name, r.started_at, -1), (r.end_station_name, r.ended_at, 1)):
            if fold(name) not in (None, "", "unknown"):
                events[at.date(), fold(name)][at] += change
    docks = defaultdict(list)
    for r in station_docks(spark, odd_dir).collect():
        docks[fold(r.station_name)].append((r.valid_from, r.record_id, r.docks))
    want = {}
    for (day, station), changes in events.items():
        balance = low = high = 0
        for at in sorted(changes):
            balance += changes[at]
            low, high = min(low, balance), max(high, balance)
        known = max((x for x in docks[station] if x[0] <= day), default=None)
        missing = max(0, high - low - known[2]) if known else None
        want[day, station] = (-low, high - low, balance, known and known[2], missing)
    found = {(r.date, r.station): tuple(r)[2:] for r in planning.daily_dock_needs(spark, odd_dir).collect()}
    assert found == want


def test_hours_with_trips_and_carried_weather(spark, odd_dir):
    trips, days = Counter(), set()
    for r in hour_facts(spark, odd_dir).collect():
        if r.date is not None:
            days.add(r.date)
            trips[r.date, r.hour] += (r.classic_trips or 0) + (r.electric_trips or 0)
    readings, values = Counter(), defaultdict(list)
    for r in weather(spark, odd_dir).collect():
        hour = r.observed_at.replace(minute=0, second=0, microsecond=0)
        readings[hour] += 1
        for name in ("temperature_c", "precipitation_mm_h"):
            if r[name] is not None and math.isfinite(r[name]):
                values[name, hour].append(r[name])
    first, last = min(days), max(days)
    at, known, want = min([*readings, datetime.combine(first, datetime.min.time())]), {}, {}
    while at.date() <= last:
        for name in ("temperature_c", "precipitation_mm_h"):
            if values[name, at]:
                known[name] = sum(values[name, at]) / len(values[name, at])
        if at.date() >= first:
            want[at.date(), at.hour] = (trips[at.date(), at.hour], readings[at], known.get("temperature_c"), known.get("precipitation_mm_h"))
        at += timedelta(hours=1)
    found = {(r.date, r.hour): tuple(r)[2:] for r in planning.hourly_demand_and_weather(spark, odd_dir).collect()}
    assert found.keys() == want.keys()
    for key, row in want.items():
        assert found[key] == pytest.approx(row), key


def degrees(lat, lng):
    found = []
    for text, most in ((lat, 90), (lng, 180)):
        if text is None or not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text.strip(), re.ASCII) or abs(float(text)) > most:
            return None
        found.append(float(text) + 0.0)
    return tuple(found)


def test_station_directory(spark, odd_dir):
    names, codes, places = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for r in rides(spark, odd_dir).collect():
        for side in ("start", "end"):
            name = r[f"{side}_station_name"]
            if fold(name) in (None, "", "unknown"):
                continue
            names[fold(name)][unicodedata.normalize("NFC", name).strip()] += 1
            codes[fold(name)][(r[f"{side}_station_id"] or "").strip()] += 1
            places[fold(name)][degrees(r[f"{side}_lat"], r[f"{side}_lng"])] += 1

    def best(votes):
        return min((x for x in votes if x), key=lambda x: (-votes[x], x), default=None)

    want = {k: (best(names[k]), best(codes[k]), *(best(places[k]) or (None, None)), sum(names[k].values())) for k in names}
    for _ in range(2):
        found = planning.build_station_directory(spark, odd_dir)
        assert {r.normalized_name: tuple(r)[1:] for r in found.collect()} == want
    assert spark.read.parquet(job_output(spark, odd_dir, "station_directory")).count() == len(want)


def test_speeds_of_rides(spark, odd_dir, clean):
    found = {r.ride_id: r for r in planning.ride_speed_check(spark, odd_dir).collect()}
    assert len(found) == len(clean)
    fast = 0
    for r in clean:
        a, b, row = degrees(r.start_lat, r.start_lng), degrees(r.end_lat, r.end_lng), found[r.ride_id]
        if a is None or b is None:
            assert tuple(row)[1:] == (None, None, None)
            continue
        # The chord through the sphere, accurate for short distances as well.
        x, y = ([math.cos(math.radians(p[0])) * math.cos(math.radians(p[1])), math.cos(math.radians(p[0])) * math.sin(math.radians(p[1])), math.sin(math.radians(p[0]))] for p in (a, b))
        km = 2 * 6371 * math.asin(min(1, math.dist(x, y) / 2))
        assert row.straight_km == pytest.approx(km, rel=1e-6, abs=1e-8)
        assert row.speed_kmh == pytest.approx(row.straight_km / (r.trip_duration_min / 60))
        assert row.too_fast == (row.speed_kmh > 40)
        fast += row.too_fast
    assert spark.read.parquet(job_output(spark, odd_dir, "too_fast_rides")).count() == fast > 0


def test_clusters_are_a_local_minimum(spark, odd_dir):
    trips = defaultdict(Counter)
    for r in hour_facts(spark, odd_dir).collect():
        if valid(r.start_station_name):
            trips[r.start_station_name][r.is_weekend * 24 + r.hour] += (r.classic_trips or 0) + (r.electric_trips or 0)
    shares = {s: [n[i] / sum(n.values()) for i in range(48)] for s, n in trips.items() if sum(n.values())}
    found = planning.cluster_station_profiles(spark, odd_dir).collect()
    assert {r.start_station_name: r.total_trips for r in found} == {s: sum(trips[s].values()) for s in shares}
    members = defaultdict(list)
    for r in found:
        members[r.cluster].append(shares[r.start_station_name])
    means = [[sum(x) / len(x) for x in zip(*members[c])] for c in range(4)]
    assert sorted(members) == [0, 1, 2, 3]
    assert [sum(m[24:]) for m in means] == sorted(sum(m[24:]) for m in means)
    for r in found:
        distances = [math.dist(shares[r.start_station_name], m) for m in means]
        assert r.distance == pytest.approx(distances[r.cluster], abs=1e-9)
        assert min(distances) >= 0.99 * r.distance - 1e-9


def test_fewer_clusters_than_asked_for(spark):
    rows = [("a", date(2025, 10, 1), h, 0, 2, 0) for h in (8, 9)] + [("b", date(2025, 10, 4), 12, 1, 1, 1), ("c", date(2025, 10, 4), 12, 1, 5, 0)]
    facts = spark.createDataFrame(rows, "start_station_name string, date date, hour int, is_weekend int, classic_trips int, electric_trips int")
    found = profiles.usage_profiles(facts)
    centers = profiles.cluster_centers(found)
    assert {r.start_station_name: (r.cluster, r.distance) for r in profiles.assign_clusters(found, centers).collect()} == {"a": (0, 0), "b": (1, 0), "c": (1, 0)}
    assert profiles.cluster_centers(found.limit(0)) == []


def test_backtest_knows_only_the_past(spark):
    """Made-up facts: two stations whose demand depends on the hour."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    start = date(2025, 10, 1)
    rows = [
        (start + timedelta(d), h, s, (9 if s == "a" else 2) if h == hour else 1, 0)
        for d in range(24) for s, hour in (("a", 8), ("b", 17)) for h in (hour, 12) if (d + h) % 5
    ]
    kinds = "date date, hour int, start_station_name string, classic_trips int, electric_trips int"
    spark.createDataFrame(rows, kinds).write.parquet(f"{folder}/hour_facts.parquet")
    readings = [(datetime(2025, 10, 1) + timedelta(hours=h), float(h % 24), 0.0) for h in range(0, 500, 3)]
    spark.createDataFrame(readings, "observed_at timestamp_ntz, temperature_c double, precipitation_mm_h double").write.parquet(f"{folder}/weather.parquet")
    found = {(r.fold, r.model): r for r in planning.backtest_demand_forecast(spark, folder).collect()}
    labels = {(d, h, s): n for d, h, s, n, _ in rows}
    last = max(d for d, *_ in rows)
    assert {k for k, _ in found} == {2, 3, 4}
    for fold in (2, 3, 4):
        begin = last - timedelta(7 * (4 - fold) + 6)
        grid = [(start + timedelta(d), h, s) for d in range((last - start).days + 1) for h in range(24) for s in "ab"]
        past = [labels.get(k, 0) for k in grid if k[0] < begin]
        tested = [labels.get(k, 0) for k in grid if begin <= k[0] < begin + timedelta(7)]
        mean = sum(past) / len(past)
        row = found[fold, "baseline"]
        assert (row.test_from, row.test_rows) == (begin, len(tested))
        assert row.rmse == pytest.approx(math.sqrt(sum((x - mean) ** 2 for x in tested) / len(tested)))
        assert row.mae == pytest.approx(sum(abs(x - mean) for x in tested) / len(tested))
        assert found[fold, "forecast"].rmse < row.rmse


def test_facts_from_csv_files_keep_awkward_names(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = ['Main, "Old" St', "Back\\slash", "Two\nlines", "Quote\" end\\", "Plain"]
    rows = [ride(f"r{i}", "2025-10-01 08:00:00", f"2025-10-01 08:1{i}:00", start_name=a, end_name=b) for i, (a, b) in enumerate(zip(names, names[1:] + names[:1]))]
    delivered = frame(spark, rows)
    lines = [",".join(delivered.columns[:13])]
    for r in delivered.collect():
        lines.append(",".join("" if x is None else '"' + x.replace('"', '""') + '"' for x in tuple(r)[:13]))
    with open(f"{folder}/tripdata_202510_001_1.csv", "w") as file:
        file.write("\n".join(lines) + "\n")
    for _ in range(2):
        facts = preparation.prepare_facts_from_csv(spark, f"{folder}/*.csv", f"{folder}/out")
        expected = preparation.facts.build_facts(cleaning.clean_rides(delivered))
        ok, why = same_rows(facts.toPandas(), expected.toPandas())
        assert ok, why
    assert {r.start_station_name for r in facts.collect()} == set(names)
    with open(f"{folder}/out/{preparation.FACT_FILE}") as file:
        assert file.readline().startswith("date,hour,")


def test_published_tables_are_readable_and_replaced(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = publish_table(spark.range(3), f"{folder}/t")
    publish_table(spark.range(5), f"{folder}/t")
    assert spark.read.parquet(f"{folder}/t").count() == 5 and first.count() == 3
    with pytest.raises(Exception):
        publish_table(spark.range(9).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), f"{folder}/t")
    assert spark.read.parquet(f"{folder}/t").count() == 5
    spark.range(1).write.parquet(f"{folder}/foreign")
    with pytest.raises(FileExistsError):
        publish_table(spark.range(2), f"{folder}/foreign")
    assert spark.read.parquet(f"{folder}/foreign").count() == 1
