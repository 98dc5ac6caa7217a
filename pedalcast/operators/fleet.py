"""How many bikes are ridden at the same time, to size the fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SECOND = 1_000_000
_HOUR = 3600 * _SECOND


def _floor(micros: Column, step: int) -> Column:
    return micros - F.pmod(micros, F.lit(step))


def hour_portions(rides: DataFrame) -> DataFrame:
    """Each ride cut at full UTC hours: ``rideable_type, hour, since, until`` in
    microseconds. A ride is under way from its start up to, not including, its end."""
    begin, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    hours = F.sequence(_floor(begin, _HOUR), _floor(end - 1, _HOUR), F.lit(_HOUR))
    timed = rides.where("started_at < ended_at").select("rideable_type", begin.alias("begin"), end.alias("end"), F.explode(hours).alias("hour"))
    return timed.select(
        "rideable_type", "hour", F.greatest("begin", "hour").alias("since"), F.least("end", F.col("hour") + _HOUR).alias("until")
    )


def bikes_on_the_road(rides: DataFrame) -> DataFrame:
    """Most rides under way at once in every UTC hour with a ride, when that was
    first so, the same for classic and electric bikes, and the minutes ridden.

    Rides that go on from the hour before enter at the full hour, so every hour
    is counted by itself. Changes are summed per instant, then within each
    second, then over the seconds of the hour: a task holds at most a million
    instants or 3600 seconds at a time, however many rides there are.
    """
    kinds = {
        "all": F.lit(1),
        "classic": F.coalesce((F.col("rideable_type") == "classic_bike").cast("int"), F.lit(0)),
        "electric": F.coalesce((F.col("rideable_type") == "electric_bike").cast("int"), F.lit(0)),
    }
    changes = F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("sign"), (F.col("until") - F.col("since")).alias("ridden")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"), F.lit(0).cast("bigint").alias("ridden")),
    )
    moves = hour_portions(rides).select("hour", *[kind.alias(name) for name, kind in kinds.items()], F.explode(changes).alias("move"))
    instants = (
        moves.where(F.col("move.at") < F.col("hour") + _HOUR)
        .groupBy("hour", _floor(F.col("move.at"), _SECOND).alias("second"), F.col("move.at").alias("at"))
        .agg(*[F.sum(F.col(name) * F.col("move.sign")).alias(name) for name in kinds], F.sum("move.ridden").alias("ridden"))
    )
    within = Window.partitionBy("hour", "second").orderBy("at")
    running = instants.withColumns({f"{name}_now": F.sum(name).over(within) for name in kinds})
    seconds = running.groupBy("hour", "second").agg(
        F.max(F.struct("all_now", (-F.col("at")).alias("before"))).alias("peak"),
        *[F.max(f"{name}_now").alias(f"{name}_peak") for name in ("classic", "electric")],
        *[F.sum(name).alias(name) for name in kinds],
        F.sum("ridden").alias("ridden"),
    )
    over = Window.partitionBy("hour").orderBy("second")
    carried = seconds.withColumns({f"{name}_base": F.sum(name).over(over) - F.col(name) for name in kinds})
    peak = F.struct((F.col("all_base") + F.col("peak.all_now")).alias("bikes"), F.col("peak.before").alias("before"))
    hours = carried.groupBy("hour").agg(
        F.max(peak).alias("peak"),
        *[F.max(F.col(f"{name}_base") + F.col(f"{name}_peak")).alias(f"peak_{name}") for name in ("classic", "electric")],
        F.sum("ridden").alias("ridden"),
    )
    return hours.select(
        F.timestamp_micros("hour").alias("hour_start"),
        F.col("peak.bikes").alias("peak_bikes"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
        "peak_classic",
        "peak_electric",
        (F.col("ridden") / (60 * _SECOND)).alias("riding_min"),
    )
