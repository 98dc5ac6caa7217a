"""Bikes and docks that stations need to run neither empty nor full."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import utc_date
from pedalcast.operators.places import with_station

_MINUTE = 60_000_000


def station_events(rides: DataFrame) -> DataFrame:
    """Changes of each station's stock: ``station, at`` (microseconds), ``date``
    and ``change``, one row per station and instant. A ride takes a bike where
    it starts and brings one where it ends. Unnamed stations are left out."""
    sides = F.array(
        F.struct(F.col("start_station_name").alias("name"), F.col("started_at").alias("time"), F.lit(-1).alias("change")),
        F.struct(F.col("end_station_name").alias("name"), F.col("ended_at").alias("time"), F.lit(1).alias("change")),
    )
    moves = rides.select(F.explode(sides).alias("move")).select("move.*").where("time is not null")
    return (
        with_station(moves, "name")
        .groupBy("station", F.unix_micros("time").alias("at"), utc_date("time").alias("date"))
        .agg(F.sum("change").alias("change"))
    )


def balance_extremes(events: DataFrame) -> DataFrame:
    """Lowest, highest and last running balance per date and station, from 0.

    The running sum is taken within each minute first, then over the day's
    minutes, so a task never holds more than a minute or 1440 rows of a station.
    """
    minute = F.expr(f"at div {_MINUTE}").alias("minute")
    inner = Window.partitionBy("date", "station", "minute").orderBy("at")
    running = events.select("date", "station", minute, "at", "change").withColumn("sum", F.sum("change").over(inner))
    minutes = running.groupBy("date", "station", "minute").agg(
        F.min("sum").alias("least"), F.max("sum").alias("most"), F.sum("change").alias("change")
    )
    before = F.sum("change").over(Window.partitionBy("date", "station").orderBy("minute")) - F.col("change")
    return (
        minutes.withColumn("before", before)
        .groupBy("date", "station")
        .agg(
            F.least(F.lit(0), F.min(F.col("before") + F.col("least"))).alias("low"),
            F.greatest(F.lit(0), F.max(F.col("before") + F.col("most"))).alias("high"),
            F.sum("change").alias("closing_balance"),
        )
    )


def dock_periods(docks: DataFrame) -> DataFrame:
    """``station, docks`` and the dates ``since`` and ``until`` (exclusive, null
    for the last) between which the count holds. Of records for one date, the
    highest ``record_id`` counts."""
    latest = with_station(docks, "station_name").groupBy("station", F.col("valid_from").alias("since")).agg(
        F.max_by("docks", "record_id").alias("docks")
    )
    return latest.withColumn("until", F.lead("since").over(Window.partitionBy("station").orderBy("since")))


def daily_dock_needs(rides: DataFrame, docks: DataFrame) -> DataFrame:
    """Stock and docks that each station needs per day, beside its docks.

    ``start_bikes`` is the stock in the morning that never runs out during the
    day, ``docks_needed`` the room for the highest stock that follows from it.
    ``missing_docks`` is null where no dock count is known.
    """
    needs = balance_extremes(station_events(rides)).select(
        "date", "station", (-F.col("low")).alias("start_bikes"), (F.col("high") - F.col("low")).alias("docks_needed"), "closing_balance"
    )
    known = dock_periods(docks).withColumnRenamed("station", "of")
    holds = (F.col("date") >= F.col("since")) & (F.col("until").isNull() | (F.col("date") < F.col("until")))
    joined = needs.join(known, (F.col("station") == F.col("of")) & holds, "left").drop("of", "since", "until")
    missing = F.when(F.col("docks").isNotNull(), F.greatest(F.col("docks_needed") - F.col("docks"), F.lit(0)))
    return joined.withColumn("missing_docks", missing.cast("bigint"))
