"""How long a ride will take, from what is known when it starts and where it goes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions import epoch_seconds, hash_sampled, utc_date, utc_hour
from pedalcast.operators.places import add_positions, great_circle_km, is_unnamed

LABEL = "trip_duration_min"
TRAIN_FRACTION = 0.7
SPLIT_SEED = 42

#: A position that no ride has, for rides without one.
_NOWHERE = -999.0


def ride_features(rides: DataFrame) -> DataFrame:
    """``ride_id``, ``split``, the duration and the numeric features of each clean ride.

    No feature uses the end time. Unusable coordinates and unknown types have
    values of their own, so every ride has all features.
    """
    start, end = F.col("start_place"), F.col("end_place")

    def kind(column: str, values: list[str]):
        return F.coalesce(sum((F.when(F.col(column) == v, i + 1).otherwise(0) for i, v in enumerate(values)), F.lit(0)), F.lit(0))

    named = ~is_unnamed(F.col("start_station_name"))
    features = {
        "km": great_circle_km(start, end),
        "start_latitude": start["latitude"],
        "start_longitude": start["longitude"],
        "end_latitude": end["latitude"],
        "end_longitude": end["longitude"],
        "bike": kind("rideable_type", ["classic_bike", "electric_bike"]),
        "rider": kind("member_casual", ["member", "casual"]),
        "returns": (named & (F.col("start_station_name") == F.col("end_station_name"))).cast("int"),
        "hour": utc_hour("started_at") + F.pmod(F.floor(epoch_seconds("started_at") / 60), F.lit(60)) / 60,
        "weekday": F.dayofweek(utc_date("started_at")),
    }
    split = F.when(hash_sampled(SPLIT_SEED, "ride_id", TRAIN_FRACTION), "train").otherwise("test")
    columns = [F.coalesce(value.cast("double"), F.lit(_NOWHERE)).alias(name) for name, value in features.items()]
    return add_positions(rides).select("ride_id", split.alias("split"), LABEL, *columns)


def fit_durations(features: DataFrame, trees: int = 20, depth: int = 8) -> PipelineModel:
    """A regression forest on all training rides of ``ride_features``. Its trees
    grow together, so the rides are read about once per level, not per tree."""
    vector = VectorAssembler(inputCols=[c for c in features.columns if c not in ("ride_id", "split", LABEL)], outputCol="features")
    forest = RandomForestRegressor(
        labelCol=LABEL, numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=10, featureSubsetStrategy="0.6", seed=SPLIT_SEED
    )
    return PipelineModel([vector, forest.fit(vector.transform(features.where("split = 'train'")))])


def predict_durations(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Both predictions of each ride: ``baseline``, the mean training duration,
    and ``forecast``, the model's."""
    mean = features.where("split = 'train'").agg(F.avg(LABEL)).scalar()
    return model.transform(features).select("ride_id", "split", LABEL, mean.alias("baseline"), F.col("prediction").alias("forecast"))


def duration_errors(predictions: DataFrame) -> DataFrame:
    """Error of each model and split over the rows of ``predict_durations``."""
    models = F.array(*[F.struct(F.lit(name).alias("model"), F.col(name).alias("prediction")) for name in ("baseline", "forecast")])
    error = F.col(LABEL) - F.col("m.prediction")
    return (
        predictions.select("split", LABEL, F.explode(models).alias("m"))
        .groupBy("m.model", "split")
        .agg(F.count("*").alias("rides"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"))
    )
