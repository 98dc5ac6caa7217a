"""Who rides how: totals, bike mix, weekend share and durations per rider type.

Rider types are folded (trimmed, lower-cased, null as '') where the
analysis says so; ``rider_duration_stats`` groups them as stored. Mean
durations are re-weighted by trips, because each fact row's mean covers a
different number of rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import demand, is_valid_station, lower_rider_type, round2_decimal
from pedalcast.operators.quantiles import lower_quantiles
from pedalcast.operators.ranking import top_k, top_k_per_group


def _folded(facts: DataFrame) -> DataFrame:
    return facts.withColumn("member_casual", lower_rider_type("member_casual"))


def _duration_or_zero():
    return F.coalesce(F.col("avg_duration_min"), F.lit(0.0))


def rider_summary(facts: DataFrame) -> DataFrame:
    """Trips, bike-type split and trip-weighted mean duration per rider type.

    The mean is sum(duration * trips) / sum(trips), 0.0 without trips.
    """
    d = demand()
    sums = _folded(facts).groupBy("member_casual").agg(
        F.sum(d).alias("total_trips"),
        F.sum(F.coalesce("classic_trips", F.lit(0))).alias("classic_trips"),
        F.sum(F.coalesce("electric_trips", F.lit(0))).alias("electric_trips"),
        F.sum(_duration_or_zero() * d).alias("_weighted"),
    )
    return sums.select(
        "member_casual",
        "total_trips",
        "classic_trips",
        "electric_trips",
        F.coalesce(F.try_divide(F.col("_weighted"), F.col("total_trips")), F.lit(0.0)).alias("avg_duration_min"),
    )


def rider_weekend_share(facts: DataFrame) -> DataFrame:
    """Share of each rider type's trips made at weekends, highest first."""
    d = demand()
    sums = _folded(facts).groupBy("member_casual").agg(
        F.sum(F.when(F.col("is_weekend") == 1, d).otherwise(0)).alias("weekend_trips"),
        F.sum(F.when(F.col("is_weekend") == 0, d).otherwise(0)).alias("weekday_trips"),
    )
    share = F.try_divide(F.col("weekend_trips").cast("double"), F.col("weekend_trips") + F.col("weekday_trips"))
    return sums.withColumn("weekend_share", F.coalesce(share, F.lit(0.0))).orderBy(
        F.desc("weekend_share"), F.asc("member_casual")
    )


def rider_electric_share(facts: DataFrame, k: int = 2) -> DataFrame:
    """Rider types ranked by the share of their trips on electric bikes."""
    sums = _folded(facts).groupBy("member_casual").agg(
        F.sum(F.coalesce("electric_trips", F.lit(0))).alias("electric_trips"),
        F.sum(demand()).alias("total_trips"),
    )
    share = F.coalesce(F.try_divide(F.col("electric_trips").cast("double"), F.col("total_trips")), F.lit(0.0))
    sums = sums.withColumn("electric_share", share)
    ranked = top_k(sums, k, [F.desc("electric_share"), F.asc("member_casual")])
    return ranked.select("rank", "member_casual", "electric_trips", "total_trips", "electric_share")


def rider_segment_count(facts: DataFrame) -> DataFrame:
    """Number of distinct folded rider types; a null counts as ''."""
    return facts.agg(F.count_distinct(lower_rider_type("member_casual")).alias("rider_segments"))


def rider_duration_stats(facts: DataFrame, exact: bool = True) -> DataFrame:
    """Per rider type as stored: trips, weighted mean duration, unweighted
    min, max and median of the fact rows' mean durations, distinct routes.

    Groups without trips are dropped; figures are rounded to 2 decimals.
    With ``exact`` the median is the exact lower median, found by a
    distributed selection (``pedalcast.operators.quantiles``); otherwise
    Spark's ``percentile_approx`` sketch gives a value within a small rank
    error. Routes are ``start || ' -> ' || end`` texts with both names set.
    """
    d = demand()
    route = F.when(
        F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull(),
        F.concat(F.col("start_station_name"), F.lit(" -> "), F.col("end_station_name")),
    )
    aggs = [
        F.sum(d).alias("total_trips"),
        F.sum(F.col("avg_duration_min") * d).alias("_weighted"),
        F.min("avg_duration_min").alias("_min"),
        F.max("avg_duration_min").alias("_max"),
        F.count_distinct(route).alias("distinct_routes"),
    ]
    if not exact:
        aggs.append(F.percentile_approx("avg_duration_min", 0.5, 10000).alias("_median"))
    stats = facts.groupBy("member_casual").agg(*aggs)
    if exact:
        medians = lower_quantiles(facts, ["member_casual"], "avg_duration_min", 0.5, "_median")
        stats = stats.join(medians, stats["member_casual"].eqNullSafe(medians["member_casual"]), "left").drop(
            medians["member_casual"]
        )
    return (
        stats.where(F.col("total_trips") != 0)
        .select(
            "member_casual",
            "total_trips",
            round2_decimal(F.col("_weighted") / F.col("total_trips")).alias("weighted_avg_duration_min"),
            round2_decimal("_min").alias("min_avg_duration_min"),
            round2_decimal("_max").alias("max_avg_duration_min"),
            round2_decimal("_median").alias("median_avg_duration_min"),
            "distinct_routes",
        )
        .orderBy(F.desc("total_trips"), F.asc_nulls_last("member_casual"))
    )


def _valid_route_rows(facts: DataFrame) -> DataFrame:
    return facts.where(is_valid_station("start_station_name") & is_valid_station("end_station_name"))


def top_routes_by_rider_type(facts: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest directed routes for each folded rider type."""
    sums = (
        _folded(_valid_route_rows(facts))
        .groupBy("member_casual", "start_station_name", "end_station_name")
        .agg(F.sum(demand()).alias("total_trips"))
    )
    order = [F.desc("total_trips"), F.asc("start_station_name"), F.asc("end_station_name")]
    ranked = top_k_per_group(sums, ["member_casual"], k, order)
    return ranked.select("member_casual", "rank", "start_station_name", "end_station_name", "total_trips")


def round_trip_share(facts: DataFrame) -> DataFrame:
    """Share of each rider type's trips that end where they started."""
    d = demand()
    sums = (
        _folded(_valid_route_rows(facts))
        .groupBy("member_casual")
        .agg(
            F.sum(d).alias("total_trips"),
            F.sum(F.when(F.col("start_station_name") == F.col("end_station_name"), d).otherwise(0)).alias(
                "round_trips"
            ),
        )
    )
    share = F.coalesce(F.try_divide(F.col("round_trips").cast("double"), F.col("total_trips")), F.lit(0.0))
    return sums.withColumn("round_trip_share", share)


def rider_hourly_profile(facts: DataFrame) -> DataFrame:
    """How each rider type's trips spread over the hours of the day.

    The per-type total comes from a window over the (at most 24) hourly sums
    of that type.
    """
    sums = _folded(facts).groupBy("member_casual", "hour").agg(F.sum(demand()).alias("total_trips"))
    rider_total = F.sum("total_trips").over(Window.partitionBy("member_casual"))
    share = F.coalesce(F.try_divide(F.col("total_trips").cast("double"), rider_total), F.lit(0.0))
    return sums.withColumn("share_of_rider", share)


def rider_type_route_overlap(facts: DataFrame) -> DataFrame:
    """How members and casual riders share each valid directed route.

    Per route: all trips, trips by members, trips by casual riders and the
    two shares of the route's trips (0.0 for a route without trips). Rider
    types are folded; other or missing types count in the total only, so the
    shares need not add up to one. Routes with a high casual share are where
    a membership offer reaches the most riders who are not yet members.
    """
    d = demand()
    rider = F.col("member_casual")
    sums = (
        _folded(_valid_route_rows(facts))
        .groupBy("start_station_name", "end_station_name")
        .agg(
            F.sum(d).alias("total_trips"),
            F.sum(F.when(rider == "member", d).otherwise(0)).alias("member_trips"),
            F.sum(F.when(rider == "casual", d).otherwise(0)).alias("casual_trips"),
        )
    )

    def share(part: str):
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col("total_trips")), F.lit(0.0))

    return sums.select(
        "start_station_name",
        "end_station_name",
        "total_trips",
        "member_trips",
        "casual_trips",
        share("member_trips").alias("member_share"),
        share("casual_trips").alias("casual_share"),
    )
