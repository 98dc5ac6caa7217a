"""When do people ride: demand by hour, day of week, date and month.

All measures sum fact-row demand (classic + electric trips); a fact row is
already an aggregate of rides, so rows are never counted as trips. Every
analysis starts with a grouped sum that Spark pre-aggregates per task, so
only one row per task and group is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions import day_name, demand, round_ratio_half_away
from pedalcast.functions.calendar import DAY_ABBREVIATIONS
from pedalcast.operators.ranking import best_per_group, top_k, top_k_per_group


def _hour_sums(facts: DataFrame, keys) -> DataFrame:
    return facts.groupBy(*keys).agg(F.sum(demand()).alias("total_trips"))


def top_hours(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k hours of day with the most trips: ``rank, hour, total_trips``."""
    sums = _hour_sums(facts, ["hour"])
    return top_k(sums, k, [F.desc("total_trips"), F.asc("hour")]).select("rank", "hour", "total_trips")


def top_hours_by_day_type(facts: DataFrame, k: int = 5) -> DataFrame:
    """Top k hours for weekdays (0) and weekends (1); other flags ignored."""
    sums = _hour_sums(facts.where(F.col("is_weekend").isin(0, 1)), ["is_weekend", "hour"])
    ranked = top_k_per_group(sums, ["is_weekend"], k, [F.desc("total_trips"), F.asc("hour")])
    return ranked.select("is_weekend", "rank", "hour", "total_trips")


def top_hours_by_day(facts: DataFrame, k: int = 5) -> DataFrame:
    """Top k hours within each day of the week, summed over all its dates."""
    sums = _hour_sums(facts, ["day_of_week", "hour"])
    ranked = top_k_per_group(sums, ["day_of_week"], k, [F.desc("total_trips"), F.asc("hour")])
    return ranked.select("day_of_week", "rank", "hour", "total_trips")


def top_days_with_peak_hour(facts: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest days of the week, each with its busiest hour."""
    sums = _hour_sums(facts, ["day_of_week", "hour"])
    peaks = best_per_group(sums, ["day_of_week"], [-F.col("total_trips"), F.col("hour")], ["hour", "total_trips"])
    totals = sums.groupBy("day_of_week").agg(F.sum("total_trips").alias("day_total"))
    days = totals.join(peaks, "day_of_week").select(
        "day_of_week",
        F.col("day_total").alias("total_trips"),
        F.col("hour").alias("peak_hour"),
        F.col("total_trips").alias("peak_trips"),
    )
    ranked = top_k(days, k, [F.desc("total_trips"), F.asc("day_of_week")])
    return ranked.select(
        "rank", "day_of_week", day_name("day_of_week").alias("day_name"), "total_trips", "peak_hour", "peak_trips"
    )


def day_type_rank_grid(facts: DataFrame, k: int = 5) -> DataFrame:
    """Weekend and weekday top-k hours side by side, one row per rank."""
    ranked = top_hours_by_day_type(facts, k)

    def side(flag, col):
        return F.max(F.when(F.col("is_weekend") == flag, F.col(col)))

    return (
        ranked.groupBy("rank")
        .agg(
            side(1, "hour").alias("weekend_hour"),
            side(1, "total_trips").alias("weekend_trips"),
            side(0, "hour").alias("weekday_hour"),
            side(0, "total_trips").alias("weekday_trips"),
        )
        .orderBy("rank")
    )


def day_rank_grid(facts: DataFrame, k: int = 5) -> DataFrame:
    """Top-k hours per day as a grid: one row per rank 1..k, one column per
    day (sun..sat); a cell reads 'HH(total)', or '' when absent."""
    ranked = top_hours_by_day(facts, k)
    cell = F.format_string("%02d(%d)", F.col("hour"), F.col("total_trips"))
    cells = [
        F.max(F.when(F.col("day_of_week") == i + 1, cell)).alias(name) for i, name in enumerate(DAY_ABBREVIATIONS)
    ]
    grid = ranked.groupBy("rank").agg(*cells)
    ranks = facts.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("rank"))
    out = ranks.join(F.broadcast(grid), "rank", "left")
    return out.select("rank", *[F.coalesce(F.col(n), F.lit("")).alias(n) for n in DAY_ABBREVIATIONS]).orderBy("rank")


def _daily_spread(facts: DataFrame) -> DataFrame:
    """Per hour: min, max, rounded mean and range of its per-weekday sums."""
    sums = _hour_sums(facts, ["hour", "day_of_week"])
    return sums.groupBy("hour").agg(
        F.min("total_trips").alias("min_daily_demand"),
        F.max("total_trips").alias("max_daily_demand"),
        round_ratio_half_away(F.sum("total_trips"), F.count(F.lit(1))).alias("avg_daily_demand"),
        (F.max("total_trips") - F.min("total_trips")).alias("demand_range"),
    )


def stable_hours(facts: DataFrame, k: int = 10) -> DataFrame:
    """Hours whose demand varies least across the days of the week."""
    spread = _daily_spread(facts)
    order = [F.asc("demand_range"), F.desc("avg_daily_demand"), F.asc("hour")]
    return top_k(spread, k, order, None).select(
        "hour", "min_daily_demand", "max_daily_demand", "avg_daily_demand", "demand_range"
    )


def unstable_hours(facts: DataFrame, k: int = 10) -> DataFrame:
    """Hours whose demand varies most across the days of the week."""
    spread = _daily_spread(facts)
    order = [F.desc("demand_range"), F.desc("avg_daily_demand"), F.asc("hour")]
    return top_k(spread, k, order, None).select(
        "hour", "min_daily_demand", "max_daily_demand", "avg_daily_demand", "demand_range"
    )


def bike_mix_by_day(facts: DataFrame) -> DataFrame:
    """Classic and electric totals and percentages per day of week.

    A day with no trips keeps its row with null percentages.
    """
    sums = facts.groupBy("day_of_week").agg(
        F.sum(F.coalesce("classic_trips", F.lit(0))).alias("total_classic_trips"),
        F.sum(F.coalesce("electric_trips", F.lit(0))).alias("total_electric_trips"),
    )
    total = F.col("total_classic_trips") + F.col("total_electric_trips")
    return (
        sums.withColumn("total_trips", total)
        .withColumns(
            {
                "electric_share_percent": round_ratio_half_away("total_electric_trips", "total_trips", 100),
                "classic_share_percent": round_ratio_half_away("total_classic_trips", "total_trips", 100),
            }
        )
        .orderBy("day_of_week")
    )


def daily_total_demand(facts: DataFrame) -> DataFrame:
    """Total, classic and electric trips per calendar date."""
    sums = facts.groupBy("date").agg(
        F.sum(demand()).alias("total_trips"),
        F.sum(F.coalesce("classic_trips", F.lit(0))).alias("classic_trips"),
        F.sum(F.coalesce("electric_trips", F.lit(0))).alias("electric_trips"),
    )
    return sums.select(
        "date",
        F.dayofweek("date").alias("day_of_week"),
        "total_trips",
        "classic_trips",
        "electric_trips",
        F.try_divide(F.col("electric_trips").cast("double"), F.col("total_trips")).alias("electric_share"),
    )


def monthly_bike_mix(facts: DataFrame) -> DataFrame:
    """Bike-type totals and electric percentage per calendar month."""
    sums = facts.groupBy(F.date_format("date", "yyyy-MM").alias("year_month")).agg(
        F.sum(F.coalesce("classic_trips", F.lit(0))).alias("total_classic_trips"),
        F.sum(F.coalesce("electric_trips", F.lit(0))).alias("total_electric_trips"),
    )
    total = F.col("total_classic_trips") + F.col("total_electric_trips")
    return sums.withColumn("total_trips", total).withColumn(
        "electric_share_percent", round_ratio_half_away("total_electric_trips", "total_trips", 100)
    )
