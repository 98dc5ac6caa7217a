"""Fleet use, quiet stations and recovered rides against plain Python, on the
table set with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from pedalcast.operators import cleaning, fleet, outages, places, recovery
from pedalcast.plans import planning
from pedalcast.plans.common import job_output, rides
from pedalcast.schemas import RIDE_COLUMNS
from test_cleaning import frame, ride
from test_planning import clean, degrees, fold

HOUR = timedelta(hours=1)


def full_hour(at):
    return at.replace(minute=0, second=0, microsecond=0)


def test_most_bikes_at_once(spark, odd_dir, clean):
    portions = defaultdict(list)
    for r in clean:
        hour = full_hour(r.started_at)
        while hour < r.ended_at:
            portions[hour].append((max(hour, r.started_at), min(hour + HOUR, r.ended_at), r.rideable_type))
            hour += HOUR

    def peak(spans):
        """Most spans at once can only begin where one of them begins."""
        counts = {at: sum(a <= at < b for a, b in spans) for at in {a for a, _ in spans}}
        return min(((-n, at) for at, n in counts.items()), default=(0, None))

    found = {r.hour_start: r for r in planning.bikes_on_the_road(spark, odd_dir).collect()}
    assert found.keys() == portions.keys()
    for hour, spans in portions.items():
        most, at = peak([s[:2] for s in spans])
        classic, electric = (-peak([s[:2] for s in spans if s[2] == kind])[0] for kind in ("classic_bike", "electric_bike"))
        row = found[hour]
        assert (row.peak_bikes, row.peak_at, row.peak_classic, row.peak_electric) == (-most, at, classic, electric)
        assert row.riding_min == pytest.approx(sum((b - a).total_seconds() for a, b, _ in spans) / 60)


def test_a_bike_returned_is_free_at_once(spark):
    rows = [
        ride("a", "2025-10-01 08:10:00", "2025-10-01 09:00:00"),
        ride("b", "2025-10-01 08:30:00.5", "2025-10-01 10:00:00.000001", rideable=None),
        ride("c", "2025-10-01 09:00:00", "2025-10-01 09:30:00", rideable="electric_bike"),
        ride("d", "2025-10-01 09:30:00", "2025-10-01 09:40:00", rideable="electric_bike"),
    ]
    found = [tuple(r)[1:5] for r in fleet.bikes_on_the_road(cleaning.clean_rides(frame(spark, rows))).orderBy("hour_start").collect()]
    day = datetime(2025, 10, 1)
    assert found == [(2, day.replace(hour=8, minute=30, microsecond=500000), 1, 0), (2, day.replace(hour=9), 0, 1), (1, day.replace(hour=10), 0, 0)]


@pytest.mark.parametrize("start, end", [("2025-10-01T00:00:00Z", "2026-01-01T00:00:00Z"), ("2025-10-03T05:00:00Z", "2025-10-07T00:00:00Z")])
def test_quiet_spells(spark, odd_dir, clean, start, end):
    first, last = (datetime.fromisoformat(x).replace(tzinfo=None) for x in (start, end))
    hours = [first + i * HOUR for i in range((last - first) // HOUR)]
    of_slot = Counter((h.weekday(), h.hour) for h in hours)
    events = defaultdict(Counter)
    for r in clean:
        for name, at in ((r.start_station_name, r.started_at), (r.end_station_name, r.ended_at)):
            if fold(name) not in ("", "unknown") and first <= at < last:
                events[fold(name)][full_hour(at)] += 1
    want = {}
    for station, counts in events.items():
        usual = Counter()
        for hour, n in counts.items():
            usual[hour.weekday(), hour.hour] += n
        spell = []
        for hour in [*hours, None]:
            if hour is not None and not counts[hour]:
                spell.append(hour)
                continue
            expected = sum(Fraction(usual[h.weekday(), h.hour], of_slot[h.weekday(), h.hour]) for h in spell)
            if expected >= 6:
                want[station, spell[0]] = (spell[-1] + HOUR, len(spell), float(expected))
            spell = []
    found = {(r.station, r.quiet_from): tuple(r)[2:] for r in outages.station_outages(cleaning.clean_rides(rides(spark, odd_dir)), start, end).collect()}
    assert found.keys() == want.keys()
    for key, (until, length, expected) in want.items():
        assert found[key] == (until, length, pytest.approx(expected))


def metres(a, b):
    x, y = ([math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)), math.sin(math.radians(p))] for p, q in (a, b))
    return 2 * 6_371_000 * math.asin(min(1, math.dist(x, y) / 2))


def test_recovered_rides(spark, odd_dir, clean):
    directory = planning.build_station_directory(spark, odd_dir).where("latitude is not null").collect()
    stations = [(r.normalized_name, r.station_name, (r.latitude, r.longitude)) for r in directory]
    delivered = rides(spark, odd_dir).select(*RIDE_COLUMNS)
    rows, distances = [], defaultdict(set)
    for r in delivered.collect():
        row = r.asDict()
        for side in ("start", "end"):
            at = degrees(r[f"{side}_lat"], r[f"{side}_lng"])
            if fold(r[f"{side}_station_name"]) in (None, "", "unknown") and at:
                far, _, name = min((metres(at, s[2]), s[0], s[1]) for s in stations)
                if far <= 250:
                    row[f"{side}_station_name"] = name
                    distances[r.ride_id and r.ride_id.strip(), side].add(round(far, 2))
        rows.append(tuple(row.values()))
    want = {tuple(r) for r in cleaning.clean_rides(spark.createDataFrame(rows, delivered.schema)).collect()}
    found = planning.recover_unnamed_rides(spark, odd_dir).collect()
    assert len(found) == len(want) > len(clean) and {tuple(r)[:-2] for r in found} == want
    filled = [(r.ride_id, side, r[f"{side}_filled_m"]) for r in found for side in ("start", "end") if r[f"{side}_filled_m"] is not None]
    assert filled and all(min(abs(x - far) for x in distances[key, side]) < 0.02 for key, side, far in filled)
    assert spark.read.parquet(job_output(spark, odd_dir, "completed_rides")).count() == len(found)


def test_names_are_filled_across_the_date_line_and_ties_go_to_the_least_name(spark):
    directory = spark.createDataFrame(
        [("b", "B", 0.0, 179.9995), ("a", "A", 0.0, 179.9995), ("pole", "Pole", 90.0, 10.0), ("nowhere", "N", None, None)],
        "normalized_name string, station_name string, latitude double, longitude double",
    )
    rows = [
        ride("1", "x", "y", start_name=None, start_lat="0", start_lng="-179.9995"),
        ride("2", "x", "y", start_name=" UNKNOWN", start_lat="89.999", start_lng="-170"),
        ride("3", "x", "y", start_name="Unknown", start_lat="0", start_lng="179"),
        ride("4", "x", "y", start_name=None, start_lat=None, end_name="", end_lat="0.0", end_lng="180"),
        ride("5", "x", "y", start_name="Named", start_lat="0", start_lng="180"),
    ]
    filled = recovery.fill_station_names(frame(spark, rows), directory)
    names = {r.ride_id: (r.start_station_name, r.end_station_name) for r in filled.collect()}
    assert names == {"1": ("A", "B"), "2": ("Pole", "B"), "3": ("Unknown", "B"), "4": (None, "A"), "5": ("Named", "B")}
    assert tuple(recovery.fill_counts(filled).first()) == (4, 2, 1, 1)


def test_each_coordinate_is_read_once_per_ride(spark):
    rides = spark.createDataFrame([("1", 5.0, "41.9", "-87.6", " 41.95 ", "-87.6")], "ride_id string, trip_duration_min double, start_lat string, start_lng string, end_lat string, end_lng string")
    speeds = places.ride_speeds(rides)
    assert speeds._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(") == 4
    assert round(speeds.first().straight_km, 2) == 5.56
