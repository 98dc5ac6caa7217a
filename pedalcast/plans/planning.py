"""Jobs for planning stations and fleet: docks, weather, positions and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators import backtest, cleaning, docks, durations, fleet, outages, places, profiles, quality, recovery
from pedalcast.operators import weather as weather_ops
from pedalcast.plans.common import hour_facts, job_output, report, rides, station_docks, weather
from pedalcast.schemas import RIDE_COLUMNS
from pedalcast.sources import publish_table, write_table


def _clean(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Clean rides, written once since jobs read them several times."""
    return write_table(cleaning.clean_rides(rides(spark, folder)), job_output(spark, folder, f"{name}_rides"))


def daily_dock_needs(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes and docks each station needs per day, against the docks it has."""
    return docks.daily_dock_needs(_clean(spark, folder, "dock_needs"), station_docks(spark, folder))


def bikes_on_the_road(spark: SparkSession, folder: str) -> DataFrame:
    """Most bikes ridden at the same time in every hour, and the minutes ridden."""
    return fleet.bikes_on_the_road(cleaning.clean_rides(rides(spark, folder)))


def find_station_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of the study period in which a normally busy station saw no ride."""
    return outages.station_outages(_clean(spark, folder, "outage"), quality.STUDY_START, quality.STUDY_END)


def recover_unnamed_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rides, with missing station names filled from the nearest station.
    The table is published, and the names missing and filled are reported."""
    delivered = rides(spark, folder)
    directory = write_table(places.station_directory(delivered), job_output(spark, folder, "named_places"))
    trimmed = cleaning.normalize_blanks(delivered.select(*RIDE_COLUMNS))
    filled = write_table(recovery.fill_station_names(trimmed, directory), job_output(spark, folder, "filled_rides"))
    report("station names", recovery.fill_counts(filled))
    return publish_table(recovery.clean_filled_rides(filled), job_output(spark, folder, "completed_rides"))


def hourly_demand_and_weather(spark: SparkSession, folder: str) -> DataFrame:
    """City-wide trips of every hour beside that hour's weather."""
    return weather_ops.hourly_demand_and_weather(hour_facts(spark, folder), weather(spark, folder))


def build_station_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Station master table from the delivered rides, published for others to read."""
    return publish_table(places.station_directory(rides(spark, folder)), job_output(spark, folder, "station_directory"))


def ride_speed_check(spark: SparkSession, folder: str) -> DataFrame:
    """Distance and speed of every clean ride; those too fast are published for inspection."""
    speeds = write_table(places.ride_speeds(cleaning.clean_rides(rides(spark, folder))), job_output(spark, folder, "ride_speeds"))
    publish_table(speeds.where(F.col("too_fast")), job_output(spark, folder, "too_fast_rides"))
    return speeds


def cluster_station_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Stations in four groups by the hours at which they are used; the mean
    profile of each group is published beside the result."""
    found = write_table(profiles.usage_profiles(hour_facts(spark, folder)), job_output(spark, folder, "station_profiles"))
    centers = profiles.cluster_centers(found, 4)
    means = spark.createDataFrame(list(enumerate(centers)), "cluster int, profile array<double>")
    publish_table(means, job_output(spark, folder, "cluster_profiles"))
    return profiles.assign_clusters(found, centers)


def backtest_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Error of a demand forecast and of the mean, for each of the last four
    weeks from what was known before it. Predictions and errors are published."""
    facts = hour_facts(spark, folder)
    city = write_table(weather_ops.hourly_demand_and_weather(facts, weather(spark, folder)), job_output(spark, folder, "city_hours"))
    grid = write_table(backtest.demand_grid(facts, city), job_output(spark, folder, "demand_grid"))
    first, last = grid.agg(F.min("date"), F.max("date")).first()
    folds = [backtest.fold_predictions(grid, *fold) for fold in (backtest.fold_starts(first, last) if first else [])]
    if not folds:
        return spark.createDataFrame([], "fold int, model string, test_from date, test_rows bigint, rmse double, mae double")
    predictions = publish_table(reduce(DataFrame.unionByName, folds), job_output(spark, folder, "backtest_predictions"))
    return publish_table(backtest.backtest_metrics(predictions), job_output(spark, folder, "backtest_metrics"))


def predict_ride_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Error of a forecast of ride durations and of the mean, on training and
    test rides. Each ride's predictions and the errors are published, and the
    fitted model is kept for scoring."""
    features = write_table(durations.ride_features(cleaning.clean_rides(rides(spark, folder))), job_output(spark, folder, "duration_features"))
    if features.where("split = 'train'").isEmpty():
        return spark.createDataFrame([], "model string, split string, rides bigint, rmse double, mae double")
    model = durations.fit_durations(features)
    model.write().overwrite().save(job_output(spark, folder, "models", "ride_duration"))
    predictions = publish_table(durations.predict_durations(features, model), job_output(spark, folder, "ride_duration_predictions"))
    return publish_table(durations.duration_errors(predictions), job_output(spark, folder, "ride_duration_errors"))
