"""City-wide demand of every hour beside the weather of that hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import demand
from pedalcast.operators.integration import sortable_micros

MEASURES = ("temperature_c", "precipitation_mm_h")
_HOUR = 3_600_000_000


def hour_grid(facts: DataFrame) -> DataFrame:
    """Every ``date, hour`` from the first to the last date of the facts."""
    span = facts.select(F.sequence(F.min("date"), F.max("date")).alias("dates"))
    hours = F.sequence(F.lit(0), F.lit(23))
    return span.select(F.explode("dates").alias("date")).select("date", F.explode(hours).alias("hour"))


def hourly_weather(weather: DataFrame) -> DataFrame:
    """``date, hour, readings`` and the mean of each measure's usable values;
    null without any."""
    at = F.floor(sortable_micros(weather, "observed_at") / _HOUR)

    def mean(name: str) -> Column:
        value = F.col(name)
        return F.avg(F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)).alias(name)

    hours = weather.where("observed_at is not null").groupBy(at.cast("bigint").alias("at"))
    means = hours.agg(F.count("*").alias("readings"), *map(mean, MEASURES))
    date = F.date_from_unix_date(F.floor(F.col("at") / 24).cast("int"))
    return means.select(date.alias("date"), F.pmod("at", F.lit(24)).cast("int").alias("hour"), "readings", *MEASURES)


def carry_forward(hours: DataFrame, measures=MEASURES) -> DataFrame:
    """Fill each measure's gaps with its last earlier value.

    Values are carried within each day, then each day starts with the last value
    before it. The second step sees one row per day, however much was measured.
    """
    in_day = Window.partitionBy("date").orderBy("hour")
    carried = hours.withColumns({m: F.last(m, ignorenulls=True).over(in_day) for m in measures})
    days = carried.groupBy("date").agg(*[F.max_by(m, F.when(F.col(m).isNotNull(), F.col("hour"))).alias(m) for m in measures])
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select("date", *[F.last(m, ignorenulls=True).over(earlier).alias(f"_{m}") for m in measures])
    filled = carried.join(starts, "date").withColumns({m: F.coalesce(m, f"_{m}") for m in measures})
    return filled.drop(*[f"_{m}" for m in measures])


def hourly_demand_and_weather(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips and weather of every hour of the facts' dates.

    Hours without rides have 0 trips. An hour without usable readings has the
    weather of the latest earlier hour that has some, also from before the
    first date; null if there is none.
    """
    trips = facts.groupBy("date", "hour").agg(F.sum(demand()).alias("total_trips"))
    grid = hour_grid(facts).withColumn("wanted", F.lit(True))
    hours = carry_forward(grid.join(hourly_weather(weather), ["date", "hour"], "full")).where("wanted")
    return hours.join(trips, ["date", "hour"], "left").select(
        "date", "hour",
        F.coalesce("total_trips", F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        *MEASURES,
    )
