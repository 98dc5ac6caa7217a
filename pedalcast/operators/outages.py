"""Spells without any ride at stations that are normally busy."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import epoch_seconds
from pedalcast.operators.places import with_station

_WEEK = 7 * 24


def _epoch_hour(time: str) -> int:
    return int(datetime.fromisoformat(time).timestamp()) // 3600


def hourly_events(rides: DataFrame, first: int, hours: int) -> DataFrame:
    """Starts and ends of rides per station and ``hour``, counted from ``first``
    (hours since the epoch); events outside the ``hours`` that follow are left out."""
    sides = F.array(
        F.struct(F.col("start_station_name").alias("name"), F.col("started_at").alias("time")),
        F.struct(F.col("end_station_name").alias("name"), F.col("ended_at").alias("time")),
    )
    hour = (F.floor(epoch_seconds("time") / 3600) - first).cast("int").alias("hour")
    events = rides.select(F.explode(sides).alias("event")).select("event.name", "event.time").select("name", hour)
    counted = events.where(F.col("hour").between(0, hours - 1)).groupBy("name", "hour").agg(F.count("*").alias("events"))
    return with_station(counted, "name").groupBy("station", "hour").agg(F.sum("events").alias("events"))


def station_outages(rides: DataFrame, start: str, end: str, least_expected: int = 6) -> DataFrame:
    """Longest runs of hours without an event in which ``least_expected`` or more
    events would be usual.

    ``start`` and ``end`` are full UTC hours with a zone. What is usual at a
    station for a weekday and hour of day is its mean over all such hours of
    the period, quiet ones included. The sums are kept as whole numbers over a
    common denominator, so the comparison is exact. Each station has one row per
    hour of the period here, whatever its number of rides.
    """
    first, hours = _epoch_hour(start), _epoch_hour(end) - _epoch_hour(start)
    weeks, rest = divmod(hours, _WEEK)
    whole = math.lcm(max(weeks, 1), weeks + 1)
    events = hourly_events(rides, first, hours)
    every = events.select("station").distinct().select("station", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("hour"))
    grid = every.withColumn("events", F.lit(0).cast("bigint")).unionByName(events).groupBy("station", "hour").agg(F.sum("events").alias("events"))

    slot = F.col("hour") % _WEEK
    share = F.when(slot < rest, F.lit(whole // (weeks + 1))).otherwise(F.lit(whole // max(weeks, 1)))
    usual = F.sum("events").over(Window.partitionBy("station", slot)) * share
    busy_before = F.count_if(F.col("events") > 0).over(Window.partitionBy("station").orderBy("hour"))
    quiet = grid.select("station", "hour", "events", usual.alias("usual"), busy_before.alias("spell")).where("events = 0")
    spells = quiet.groupBy("station", "spell").agg(
        F.min("hour").alias("since"), F.count("*").alias("quiet_hours"), F.sum("usual").alias("expected")
    )

    def time(hour):
        return F.timestamp_seconds((hour.cast("bigint") + first) * 3600)

    return spells.where(F.col("expected") >= least_expected * whole).select(
        "station",
        time(F.col("since")).alias("quiet_from"),
        time(F.col("since") + F.col("quiet_hours")).alias("quiet_until"),
        "quiet_hours",
        (F.col("expected") / whole).alias("expected_events"),
    )
