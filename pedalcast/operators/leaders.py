"""The seven headline winners of the demand analyses, as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.operators.hours import top_hours, top_hours_by_day_type
from pedalcast.operators.riders import rider_weekend_share
from pedalcast.operators.stations import top_end_stations, top_routes, top_start_stations


def _row(df: DataFrame, category: str, label, value) -> DataFrame:
    return df.select(F.lit(category).alias("category"), label.cast("string").alias("label"), value.cast("double").alias("value"))


def demand_leaders(facts: DataFrame) -> DataFrame:
    """``(category, label, value)`` for peak hour, weekend and weekday peak
    hours, most weekend-oriented rider type, top origin, destination and
    route. A category with an empty ranking has no row."""
    hours = top_hours(facts, 1)
    by_type = top_hours_by_day_type(facts, 1)
    riders = rider_weekend_share(facts).limit(1)
    parts = [
        _row(hours, "peak_hour", F.col("hour"), F.col("total_trips")),
        _row(by_type.where("is_weekend = 1"), "weekend_peak_hour", F.col("hour"), F.col("total_trips")),
        _row(by_type.where("is_weekend = 0"), "weekday_peak_hour", F.col("hour"), F.col("total_trips")),
        _row(riders, "top_weekend_rider_type", F.col("member_casual"), F.col("weekend_share")),
        _row(top_start_stations(facts, 1), "top_start_station", F.col("station_name"), F.col("total_trips")),
        _row(top_end_stations(facts, 1), "top_end_station", F.col("station_name"), F.col("total_trips")),
        _row(
            top_routes(facts, 1),
            "top_route",
            F.concat(F.col("start_station_name"), F.lit(" -> "), F.col("end_station_name")),
            F.col("total_trips"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
