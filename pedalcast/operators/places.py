"""Stations and positions as rides report them: a directory of stations, and
distances and speeds between a ride's own coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.unicode import compose_names, fold_names

EARTH_RADIUS_KM = 6371.0
MAX_SPEED_KMH = 40.0

_OUTER_SPACE = r"(?U)^[\s\x1C-\x1F]+|[\s\x1C-\x1F]+$"
_DECIMAL = r"(?U)^[\s\x1C-\x1F]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[\s\x1C-\x1F]*\z"


def with_station(df: DataFrame, name: str) -> DataFrame:
    """Add ``station``: the name folded for case, white space and Unicode form.

    Rows without a usable name are left out. Distinct names are folded once
    and looked up.
    """
    names = df.where(F.col(name).isNotNull()).select(F.col(name).alias("_spelling")).distinct()
    folded = names.withColumn("station", fold_names("_spelling")).where(~F.col("station").isin("", "unknown"))
    return df.join(folded, F.col(name) == F.col("_spelling")).drop("_spelling")


def is_unnamed(name: Column) -> Column:
    """Whether a name is missing: null, blank or 'unknown' in any case."""
    bare = F.lower(F.regexp_replace(name, _OUTER_SPACE, ""))
    return F.coalesce(bare.isin("", "unknown"), F.lit(True))


def degrees(text: Column) -> Column:
    """Delivered text as a number; null unless it is a plain decimal number."""
    return F.regexp_extract(text, _DECIMAL, 1).try_cast("double") + F.lit(0.0)


def add_positions(rides: DataFrame, **wanted: Column) -> DataFrame:
    """Add ``start_place`` and ``end_place``, each a struct of latitude and
    longitude, null unless both are numbers of degrees that exist.

    ``wanted`` may hold a condition for ``start`` and ``end``; other positions are
    not read and null. The numbers are generated as a row of their own: distances
    use each of them many times, and Spark would read the text anew every time.
    """
    sides, axes = ("start", "end"), {"lat": 90, "lng": 180}
    texts = {f"{side}_{axis}": F.col(f"{side}_{axis}") for side in sides for axis in axes}
    texts = {name: F.when(wanted[name[:-4]], text) if name[:-4] in wanted else text for name, text in texts.items()}
    numbers = F.struct(*[degrees(text).alias(f"_{name}") for name, text in texts.items()])
    read = rides.select("*", F.inline(F.array(numbers)))
    places = {}
    for side in sides:
        lat, lng = F.col(f"_{side}_lat"), F.col(f"_{side}_lng")
        usable = (F.abs(lat) <= axes["lat"]) & (F.abs(lng) <= axes["lng"])
        places[f"{side}_place"] = F.when(usable, F.struct(lat.alias("latitude"), lng.alias("longitude")))
    return read.withColumns(places).drop(*[f"_{name}" for name in texts])


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance of two positions on a sphere. The haversine form keeps its
    accuracy for short distances."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    half_lat, half_lng = (lat_b - lat_a) / 2, F.radians(b["longitude"] - a["longitude"]) / 2
    h = F.sin(half_lat) * F.sin(half_lat) + F.cos(lat_a) * F.cos(lat_b) * F.sin(half_lng) * F.sin(half_lng)
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(h), F.sqrt(F.greatest(1 - h, F.lit(0.0))))


def ride_speeds(rides: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Distance and speed of clean rides from start to end position.

    ``straight_km``, ``speed_kmh`` and ``too_fast`` are null where a position is
    unusable; no ride is dropped.
    """
    distances = add_positions(rides).withColumn("straight_km", great_circle_km(F.col("start_place"), F.col("end_place")))
    speeds = distances.withColumn("speed_kmh", F.col("straight_km") / (F.col("trip_duration_min") / 60))
    return speeds.select("ride_id", "straight_km", "speed_kmh", (F.col("speed_kmh") > max_speed_kmh).alias("too_fast"))


def station_directory(rides: DataFrame) -> DataFrame:
    """One entry per physical station with its most frequent name, operator
    code and position over all starts and ends.

    Each sighting votes for a spelling, a code and a position at once. Names are
    folded once per spelling, of which there are few beside the rides, and looked
    up before the votes are counted, so the rides' positions are read and shuffled
    once. The winners are picked by a grouped minimum; ties go to the least value.
    """
    names = rides.select(F.explode(F.array("start_station_name", "end_station_name")).alias("name")).where("name is not null").distinct()
    spellings = with_station(names, "name").withColumn("spelling", compose_names("name"))
    sides = [
        F.struct(
            F.col(f"{side}_station_name").alias("name"),
            F.nullif(F.regexp_replace(f"{side}_station_id", _OUTER_SPACE, ""), F.lit("")).alias("code"),
            F.col(f"{side}_place").alias("place"),
        )
        for side in ("start", "end")
    ]
    sightings = add_positions(rides).select(F.explode(F.array(*sides)).alias("s")).select("s.*").where("name is not null")
    named = sightings.join(F.broadcast(spellings), "name")
    no_text, no_place = F.lit(None).cast("string"), F.lit(None).cast("struct<latitude:double,longitude:double>")
    votes = F.array(
        F.struct(F.lit("name").alias("kind"), F.col("spelling").alias("text"), no_place.alias("place")),
        F.struct(F.lit("code").alias("kind"), F.col("code").alias("text"), no_place.alias("place")),
        F.struct(F.lit("place").alias("kind"), no_text.alias("text"), F.col("place")),
    )
    summed = named.select("station", F.explode(votes).alias("vote")).select("station", "vote.*").groupBy("station", "kind", "text", "place").count()

    def winner(kind: str, value: str) -> Column:
        usable = (F.col("kind") == kind) & F.col(value).isNotNull()
        return F.min(F.when(usable, F.struct(-F.col("count"), F.col(value).alias("value"))))["value"]

    best = summed.groupBy("station").agg(
        winner("name", "text").alias("station_name"),
        winner("code", "text").alias("station_id"),
        winner("place", "place").alias("place"),
        F.sum(F.when(F.col("kind") == "name", F.col("count"))).alias("sightings"),
    )
    return best.select(F.col("station").alias("normalized_name"), "station_name", "station_id", "place.latitude", "place.longitude", "sightings")
