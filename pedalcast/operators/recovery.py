"""Names for rides that were delivered without a station name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.operators import cleaning
from pedalcast.operators.places import EARTH_RADIUS_KM, add_positions, great_circle_km, is_unnamed
from pedalcast.schemas import RIDE_COLUMNS
from pedalcast.workspace import cut_lineage

MAX_DISTANCE_M = 250.0


def _cell(place: Column, size_m: float) -> list[Column]:
    """Cube of space that holds a position on the sphere. Cubes have no seams at
    the poles or at 180 degrees, unlike cells of latitude and longitude."""
    lat, lng = F.radians(place["latitude"]), F.radians(place["longitude"])
    axes = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [F.floor(axis * (EARTH_RADIUS_KM * 1000 / size_m)) for axis in axes]


def nearest_stations(places: DataFrame, directory: DataFrame, within_m: float = MAX_DISTANCE_M) -> DataFrame:
    """The nearest station of each distinct ``place`` that has one within
    ``within_m`` metres: ``place, station_name, metres``. Ties go to the least
    ``normalized_name``.

    Two positions that near lie in the same or in adjoining cubes, so each
    station is entered in 27 of them and places meet those of their own cube only.
    """
    size = within_m * 1.001
    known = directory.where("latitude is not null").select(
        "normalized_name", "station_name", F.struct("latitude", "longitude").alias("at")
    )
    steps = F.array(*[F.lit(x) for x in (-1, 0, 1)])
    names = ["x", "y", "z"]
    around = reduce(
        lambda df, axis: df.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step"),
        names,
        known.withColumns(dict(zip(names, _cell(F.col("at"), size)))),
    )
    asked = places.select("place").where("place is not null").distinct().withColumns(dict(zip(names, _cell(F.col("place"), size))))
    metres = great_circle_km(F.col("place"), F.col("at")) * 1000
    near = asked.join(around, names).withColumn("metres", metres).where(F.col("metres") <= within_m)
    best = near.groupBy("place").agg(F.min(F.struct("metres", "normalized_name", "station_name")).alias("best"))
    return best.select("place", "best.station_name", "best.metres")


def fill_station_names(rides: DataFrame, directory: DataFrame, within_m: float = MAX_DISTANCE_M) -> DataFrame:
    """Give unnamed sides of rides the name of the nearest station to their
    coordinates, if one is within ``within_m`` metres.

    Adds ``start_filled_m`` and ``end_filled_m``, the distance to the station
    filled in, null where the name stays as it is. Only rides with an unnamed
    side are joined, and each distinct position is looked up once. Those rides and
    the stations found are checkpointed, as several steps read them.
    """
    sides = ("start", "end")
    unnamed = {side: is_unnamed(F.col(f"{side}_station_name")) for side in sides}
    either = unnamed["start"] | unnamed["end"]
    missing = cut_lineage(add_positions(rides.where(either), **unnamed))
    asked = missing.select(F.explode(F.array("start_place", "end_place")).alias("place"))
    found = cut_lineage(nearest_stations(asked, directory, within_m))
    for side in sides:
        named = found.select(F.col("place").alias("_place"), F.col("station_name").alias("_name"), F.col("metres").alias(f"{side}_filled_m"))
        asks = F.col(f"{side}_place").isNotNull()
        filled = missing.where(asks).join(named, F.col(f"{side}_place") == F.col("_place"), "left")
        filled = filled.withColumn(f"{side}_station_name", F.coalesce("_name", f"{side}_station_name")).drop("_place", "_name")
        missing = filled.unionByName(missing.where(~asks).withColumn(f"{side}_filled_m", F.lit(None).cast("double")))
    kept = rides.where(~either).withColumns({f"{side}_filled_m": F.lit(None).cast("double") for side in sides})
    return kept.unionByName(missing.drop("start_place", "end_place"))


def fill_counts(filled: DataFrame) -> DataFrame:
    """Missing and filled station names per side, from ``fill_station_names``."""
    counts = []
    for side in ("start", "end"):
        done = F.col(f"{side}_filled_m").isNotNull()
        counts += [
            F.count_if(done | is_unnamed(F.col(f"{side}_station_name"))).alias(f"{side}_missing"),
            F.count_if(done).alias(f"{side}_filled"),
        ]
    return filled.agg(*counts)


def clean_filled_rides(filled: DataFrame) -> DataFrame:
    """The main cleaner on rides from ``fill_station_names``; copies of a ride
    that are otherwise equal are ordered by the distances, nulls first."""
    distances = ["start_filled_m", "end_filled_m"]
    staged = cleaning.impute_mode(cleaning.lower_rider_type(cleaning.drop_missing(filled)))
    unique = cleaning.keep_least_per_key(staged, "ride_id", RIDE_COLUMNS[1:], then=distances)
    timed = cleaning.add_duration(cleaning.drop_unparsed(cleaning.parse_times(unique)))
    return cleaning.filter_duration(timed).select(*cleaning.OUTPUT_COLUMNS, *distances)
