"""Rolling-origin test of demand forecasts: fit on the past, score the next week."""

from __future__ import annotations

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions import demand, is_valid_station
from pedalcast.workspace import cut_lineage

FOLDS = 4
FOLD_DAYS = 7
FEATURES = ["usual", "own_hour", "own_weekday", "temperature", "rain"]


def demand_grid(facts: DataFrame, city_hours: DataFrame) -> DataFrame:
    """One row per valid start station, date and hour, quiet hours included:
    ``label`` is its demand, ``temperature`` and ``rain`` the hour's weather (0
    if unknown). ``city_hours`` has every ``date, hour`` with its weather."""
    valid = facts.where(is_valid_station("start_station_name"))
    trips = valid.groupBy("start_station_name", "date", "hour").agg(F.sum(demand()).alias("label"))
    hours = city_hours.select(
        "date", "hour", F.coalesce("temperature_c", F.lit(0.0)).alias("temperature"), F.coalesce("precipitation_mm_h", F.lit(0.0)).alias("rain")
    )
    dates = hours.agg(F.sort_array(F.collect_set("date"))).scalar()
    stations = valid.select("start_station_name").distinct().select("start_station_name", F.explode(dates).alias("date"))
    grid = stations.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).join(hours, ["date", "hour"])
    grid = grid.join(trips, ["start_station_name", "date", "hour"], "left").withColumn("label", F.coalesce("label", F.lit(0)).cast("double"))
    # Halves of the days, by which a day's features leave out its own half.
    return grid.withColumns({"weekday": F.dayofweek("date"), "half": F.pmod(F.unix_date("date"), F.lit(2))})


def fold_starts(first: datetime.date, last: datetime.date) -> list[tuple[int, datetime.date]]:
    """Numbers and first test dates of the folds that have earlier dates."""
    starts = [(k, last - datetime.timedelta(FOLD_DAYS * (FOLDS - k + 1) - 1)) for k in range(1, FOLDS + 1)]
    return [(k, start) for k, start in starts if start > first]


def _history(train: DataFrame) -> DataFrame:
    """Demand summed up as far as features need it, kept since they use it often."""
    return cut_lineage(
        train.groupBy("start_station_name", "weekday", "hour", "half").agg(F.sum("label").alias("sum"), F.count("*").alias("n"))
    )


def _with_history(rows: DataFrame, train: DataFrame, own_half: bool) -> DataFrame:
    """Add mean training demand as features. For training rows themselves, a
    station's means come from the other half of the days, so that no label
    helps to predict itself. ``train`` comes from ``_history``."""
    every = train.agg(F.sum("sum") / F.sum("n")).scalar()

    def means(name: str, keys: list[str], halves: bool) -> DataFrame:
        sums = train.groupBy(*keys, *["half"] * halves).agg(F.sum("sum").alias("sum"), F.sum("n").alias("n"))
        if halves:
            sums = sums.withColumn("half", 1 - F.col("half"))
        return sums.select(*keys, *["half"] * halves, (F.col("sum") / F.col("n")).alias(name))

    found = rows.join(means("city", ["weekday", "hour"], False), ["weekday", "hour"], "left")
    for name, keys in (("own", []), ("own_hour", ["hour"]), ("own_weekday", ["weekday"])):
        by = ["start_station_name", *keys]
        found = found.join(means(name, by, own_half), by + ["half"] * own_half, "left")
    known = {name: F.coalesce(name, "own", every) for name in ("own_hour", "own_weekday", "city")}
    found = found.withColumns(known)
    return found.withColumn("usual", F.coalesce(F.try_divide(F.coalesce("own", every) * F.col("city"), every), F.lit(0.0)))


def fold_predictions(grid: DataFrame, fold: int, start: datetime.date) -> DataFrame:
    """Predictions of both models for the fold's week: ``baseline`` is the mean
    training label, ``forecast`` a linear regression on what is usual at the
    station, hour and weekday, and on the weather."""
    train = grid.where(F.col("date") < F.lit(start))
    test = grid.where(F.col("date").between(F.lit(start), F.lit(start + datetime.timedelta(FOLD_DAYS - 1))))
    history = _history(train)
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    fitted = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=1e-6).fit(
        vector.transform(_with_history(train, history, own_half=True)).select("features", "label")
    )
    scored = fitted.transform(vector.transform(_with_history(test, history, own_half=False)))
    models = F.array(
        F.struct(F.lit("baseline").alias("model"), train.agg(F.avg("label")).scalar().alias("prediction")),
        F.struct(F.lit("forecast").alias("model"), F.col("prediction")),
    )
    both = scored.select("start_station_name", "date", "hour", "label", F.explode(models).alias("m"))
    return both.select(F.lit(fold).alias("fold"), "m.model", F.lit(start).alias("test_from"), "start_station_name", "date", "hour", "label", "m.prediction")


def backtest_metrics(predictions: DataFrame) -> DataFrame:
    """Error of each fold and model over its tested grid."""
    error = F.col("label") - F.col("prediction")
    return predictions.groupBy("fold", "model", "test_from").agg(
        F.count("*").alias("test_rows"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae")
    )
