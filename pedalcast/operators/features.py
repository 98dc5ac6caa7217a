"""Labels and features for the station-hour demand models.

The label is the demand of an origin station in one hour of one date
(``station_hour_demand``). Features: hour, start code, a one-hot day of week
(eight slots, 0-7, so slot 0 is always 0), the weekend flag and an average
incoming-trips feature in one of two variants:

* ``compat`` reproduces the original job: route-hours are paired with every
  training station-hour of the same date and origin code (any hour), and the
  mean per destination code is matched to rows by *origin* code.
* ``corrected`` keeps only training route-hours, counts each once, and maps
  destination codes to origin codes through the station names, so test labels
  never leak into a feature.

The compat pairing multiplies rows; here it is computed as a weighted mean
over one row per (date, origin code) with the number of pairings as weight,
which gives the same value without materialising the product.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions import demand

DOW_SLOTS = [f"dow_{j}" for j in range(8)]
FEATURE_COLUMNS = ["hour", "start_station_name_idx"] + DOW_SLOTS + ["is_weekend", "avg_incoming_trips"]
STATION_HOUR_KEY = ["date", "hour", "start_station_name_idx"]


def route_hour_demand(facts: DataFrame) -> DataFrame:
    """Demand per date, hour and coded route."""
    keys = ["date", "hour", "start_station_name_idx", "end_station_name_idx", "day_of_week", "is_weekend"]
    return facts.groupBy(*keys).agg(F.sum(demand()).alias("total_demand"))


def station_hour_demand(facts: DataFrame) -> DataFrame:
    """The label table: demand per date, hour and origin code."""
    keys = ["date", "hour", "start_station_name_idx", "day_of_week", "is_weekend"]
    return facts.groupBy(*keys).agg(F.sum(demand()).alias("total_demand"))


def demand_summary(station_hours: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count, min, approximate quartiles, max and mean of the label.

    The quartiles come from Spark's bounded quantile sketch (rank error at
    most n / ``accuracy``), so the summary never gathers the label column.
    """
    s = station_hours.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("total_demand").alias("min_demand"),
        F.percentile_approx("total_demand", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("total_demand").alias("max_demand"),
        F.avg("total_demand").alias("mean_demand"),
    )
    return s.select(
        "rows",
        "min_demand",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max_demand",
        "mean_demand",
    )


def avg_incoming_trips(route_hours: DataFrame, split: DataFrame) -> DataFrame:
    """Original incoming-trips feature: mean route-hour demand per destination
    code, over route-hours paired with training station-hours of the same
    date and origin code (whatever their hour)."""
    pairings = (
        split.where(F.col("split") == "train")
        .groupBy("date", "start_station_name_idx")
        .agg(F.count(F.lit(1)).alias("_pairs"))
    )
    paired = route_hours.join(pairings, ["date", "start_station_name_idx"], "inner")
    return paired.groupBy("end_station_name_idx").agg(
        (F.sum(F.col("total_demand") * F.col("_pairs")) / F.sum("_pairs")).alias("avg_incoming_trips")
    )


def destination_to_origin_codes(facts: DataFrame) -> DataFrame:
    """Pairs ``(start_station_name_idx, end_station_name_idx)`` that name the
    same station on the two sides of the fact table."""
    starts = facts.where(F.col("start_station_name").isNotNull()).select(
        F.col("start_station_name").alias("_name"), "start_station_name_idx"
    ).distinct()
    ends = facts.where(F.col("end_station_name").isNotNull()).select(
        F.col("end_station_name").alias("_name"), "end_station_name_idx"
    ).distinct()
    return starts.join(ends, "_name").select("start_station_name_idx", "end_station_name_idx").distinct()


def avg_incoming_trips_corrected(route_hours: DataFrame, split: DataFrame, facts: DataFrame) -> DataFrame:
    """Corrected incoming-trips feature per origin code.

    Mean demand of training route-hours (those whose date, hour and origin
    code form a training station-hour, each counted once) arriving at the
    station(s) the origin code names; 0.0 when none arrive. One row per
    origin code of ``split``.
    """
    train_keys = split.where(F.col("split") == "train").select(*STATION_HOUR_KEY)
    train_routes = route_hours.join(train_keys, STATION_HOUR_KEY, "left_semi")
    codes = destination_to_origin_codes(facts)
    arriving = train_routes.select("end_station_name_idx", "total_demand").join(codes, "end_station_name_idx", "inner")
    means = arriving.groupBy("start_station_name_idx").agg(F.avg("total_demand").alias("avg_incoming_trips"))
    origins = split.select("start_station_name_idx").distinct()
    return origins.join(means, "start_station_name_idx", "left").select(
        "start_station_name_idx", F.coalesce(F.col("avg_incoming_trips"), F.lit(0.0)).alias("avg_incoming_trips")
    )


def next_day_station_hours(station_hours: DataFrame) -> DataFrame:
    """Station-hours to forecast: every origin code of ``station_hours`` in
    each hour 0-23 of the day after its last date.

    Same columns as a split label table, with ``split`` 'forecast' and no
    label. The hours are generated per code (no join), and the calendar
    fields follow the fact table: day_of_week 1 = Sunday, weekend days 1 and 7.
    """
    next_date = station_hours.select(F.date_add(F.max("date"), 1)).scalar()
    codes = station_hours.where(F.col("start_station_name_idx").isNotNull()).select("start_station_name_idx").distinct()
    rows = codes.select(
        next_date.alias("date"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"),
        "start_station_name_idx",
    )
    day = F.dayofweek("date")
    return rows.select(
        "date",
        "hour",
        "start_station_name_idx",
        day.alias("day_of_week"),
        F.when(day.isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        F.lit("forecast").alias("split"),
        F.lit(None).cast("long").alias("total_demand"),
    ).where(F.col("date").isNotNull())


def one_hot_day(df: DataFrame, column: str = "day_of_week") -> DataFrame:
    """Eight 0/1 columns dow_0..dow_7; dow_j is 1 when the day is j."""
    return df.withColumns({f"dow_{j}": (F.col(column) == j).cast("int") for j in range(8)}).na.fill(0, DOW_SLOTS)


def feature_table(split: DataFrame, incoming: DataFrame, mode: str = "compat") -> DataFrame:
    """One row per station-hour: key, split, the twelve feature slots, label.

    ``incoming`` is ``(end_station_name_idx, avg_incoming_trips)`` in compat
    mode (matched on the row's origin code, as the original job does) or
    ``(start_station_name_idx, avg_incoming_trips)`` in corrected mode.
    """
    key = "end_station_name_idx" if mode == "compat" else "start_station_name_idx"
    lookup = incoming.select(F.col(key).alias("_code"), F.col("avg_incoming_trips").alias("_incoming"))
    joined = split.join(lookup, split["start_station_name_idx"] == lookup["_code"], "left")
    out = one_hot_day(joined).withColumn("avg_incoming_trips", F.coalesce(F.col("_incoming"), F.lit(0.0)))
    return out.select(
        "date", "hour", "start_station_name_idx", "split", *DOW_SLOTS, "is_weekend", "avg_incoming_trips", "total_demand"
    )


def assemble_features(df: DataFrame, output: str = "features") -> DataFrame:
    """Pack the twelve slots, in order and unscaled, into one vector column."""
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol=output, handleInvalid="keep")
    return assembler.transform(df.withColumns({c: F.col(c).cast("double") for c in FEATURE_COLUMNS}))
