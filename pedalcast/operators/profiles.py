"""Groups of stations by the hours at which they are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.functions import demand, is_valid_station

#: Combinations of weekend flag and hour.
SLOTS = 48
MOST_PASSES = 200


def usage_profiles(facts: DataFrame) -> DataFrame:
    """``start_station_name, total_trips, profile`` per valid station with
    demand: its share of trips in each hour of weekdays, then of weekends."""
    slot = F.col("is_weekend") * 24 + F.col("hour")
    rows = facts.where(is_valid_station("start_station_name") & F.col("is_weekend").isin(0, 1) & F.col("hour").between(0, 23))
    sums = rows.groupBy("start_station_name").agg(
        F.sum(demand()).alias("total_trips"),
        F.array(*[F.coalesce(F.sum(F.when(slot == i, demand())), F.lit(0)) for i in range(SLOTS)]).alias("trips"),
    )
    share = F.transform("trips", lambda n: n / F.col("total_trips"))
    return sums.where("total_trips > 0").select("start_station_name", "total_trips", share.alias("profile"))


def _distance(center: list[float]) -> Column:
    gap = F.zip_with("profile", F.array(*map(F.lit, center)), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(gap, F.lit(0.0), lambda total, x: total + x))


def _nearest(centers: list[list[float]]) -> Column:
    """``distance`` and ``cluster`` of the nearest center."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centers)]))


def _farthest(profiles: DataFrame, centers: list[list[float]]) -> list[float] | None:
    """The profile farthest from all centers; null if each profile is one."""
    far = F.struct(_nearest(centers)["distance"].alias("distance"), "start_station_name", "profile")
    row = profiles.agg(F.max(far).alias("far")).first()["far"]
    return row["profile"] if row and row["distance"] > 0 else None


def cluster_centers(profiles: DataFrame, clusters: int = 4) -> list[list[float]]:
    """Mean profiles of a local minimum of the squared distances, by weekend share.

    Centers start as profiles far from each other, so there are fewer only if
    there are fewer distinct profiles. Each pass moves them to the means of the
    stations nearest to them. One left without stations starts again at the
    profile that is farthest from all others. Only the centers reach the driver.
    """
    means = [F.avg(F.col("profile")[i]) for i in range(SLOTS)]
    middle = profiles.agg(F.array(*means)).first()[0]
    if middle[0] is None:
        return []
    centers = [_farthest(profiles, [middle]) or middle]
    while len(centers) < clusters and (far := _farthest(profiles, centers)):
        centers.append(far)
    for _ in range(MOST_PASSES):
        assigned = profiles.select("profile", _nearest(centers)["cluster"].alias("cluster"))
        moved = [row["center"] for row in assigned.groupBy("cluster").agg(F.array(*means).alias("center")).orderBy("cluster").collect()]
        while len(moved) < len(centers) and (far := _farthest(profiles, moved)):
            moved.append(far)
        still = len(moved) == len(centers) and all(abs(a - b) < 1e-12 for x, y in zip(moved, centers) for a, b in zip(x, y))
        centers = moved
        if still:
            break
    return sorted(centers, key=lambda center: (sum(center[24:]), center))


def assign_clusters(profiles: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Each station's cluster and its distance to the cluster's mean profile."""
    if not centers:
        return profiles.selectExpr("start_station_name", "total_trips", "cast(null as int) cluster", "cast(null as double) distance")
    return profiles.withColumn("near", _nearest(centers)).select("start_station_name", "total_trips", "near.cluster", "near.distance")
