"""What ride corrections change in the published hourly facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.operators import facts
from pedalcast.operators.cleaning import clean_rides

FACT_KEY = ["date", "hour", "start_station_name", "end_station_name", "member_casual"]
_COUNTS = ["classic_trips", "electric_trips", "avg_duration_min"]
_SIDES = ("old", "new")


def _seconds():
    return F.round(F.col("trip_duration_min") * 60).cast("bigint")


def exact_facts(rides: DataFrame) -> DataFrame:
    """Hourly facts of delivered rides without category codes, with the number
    of rides and their whole seconds, of which the mean duration is the ratio."""
    trips = facts.filter_period(clean_rides(rides))
    return facts.add_calendar(facts.reduce_hourly(trips, {"rides": F.count("*"), "seconds": F.sum(_seconds())}))


def paired_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """The ``exact_facts`` of two versions of the rides side by side.

    One row per key, with the facts as structs ``old`` and ``new``, null where a
    version has none. Both versions are reduced together, so that their facts
    need not be matched afterwards.
    """
    versions = [facts.select_trip_features(facts.filter_period(clean_rides(r))) for r in (old, new)]
    trips = versions[0].withColumn("side", F.lit("old")).unionByName(versions[1].withColumn("side", F.lit("new")))
    sums = {}
    for side in _SIDES:
        mine, bike = F.col("side") == side, F.col("rideable_type")
        sums[f"{side}_classic_trips"] = F.count_if(mine & (bike == "classic_bike"))
        sums[f"{side}_electric_trips"] = F.count_if(mine & (bike == "electric_bike"))
        sums[f"{side}_avg_duration_min"] = F.avg(F.when(mine, F.col("trip_duration_min")))
        sums[f"{side}_rides"] = F.count_if(mine)
        sums[f"{side}_seconds"] = F.sum(F.when(mine, _seconds()))
    both = facts.add_calendar(facts.reduce_hourly(trips, sums))
    pairs = [
        F.when(F.col(f"{side}_rides") > 0, F.struct(*[F.col(f"{side}_{c}").alias(c) for c in (*_COUNTS, "rides", "seconds")])).alias(side)
        for side in _SIDES
    ]
    return both.select(*FACT_KEY, "day_of_week", "is_weekend", *pairs)


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Facts that differ between two versions from ``exact_facts``, as in
    ``changed_facts``. Keys match with null equal to null: the versions are
    stacked and grouped by key, which needs no null-safe join."""
    sides = []
    for side, version in zip(_SIDES, (old, new)):
        sides.append(version.select(*FACT_KEY, F.lit(side).alias("side"), F.struct(*_COUNTS, "rides", "seconds").alias("fact")))
    both = sides[0].unionByName(sides[1]).groupBy(*FACT_KEY).agg(
        *[F.max(F.when(F.col("side") == side, F.col("fact"))).alias(side) for side in _SIDES]
    )
    return changed_facts(both)


def changed_facts(both: DataFrame) -> DataFrame:
    """Rows of ``paired_facts`` whose versions differ.

    ``change`` is ``added``, ``removed`` or ``changed``. Mean durations are
    compared as fractions of whole numbers, so rounding is no change.
    """
    wide = [F.col(f"{a}.seconds").cast("decimal(38,0)") * F.col(f"{b}.rides") for a, b in (("old", "new"), ("new", "old"))]
    differs = (wide[0] != wide[1]) | (F.col("old.classic_trips") != F.col("new.classic_trips")) | (F.col("old.electric_trips") != F.col("new.electric_trips"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed")
    columns = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in _COUNTS for side in _SIDES]
    return both.select(*FACT_KEY, change.alias("change"), *columns).where("change is not null")
