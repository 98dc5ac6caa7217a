"""Where people ride: stations, routes, flows and imbalance.

Flow analyses turn each fact row into a departure entry for its start and an
arrival entry for its end (``explode`` of a two-element array) and aggregate
once, instead of aggregating each side and joining the results. A station
that starts a third of all rides is then just a hot key of a partial
aggregate, reduced per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions import demand, is_valid_station, round_ratio_half_away
from pedalcast.operators.quantiles import lower_quantiles
from pedalcast.operators.ranking import best_per_group, top_k, top_k_per_group
from pedalcast.workspace import cut_lineage


def _sides(facts: DataFrame, keys, valid_only: bool) -> DataFrame:
    """One entry per station side of each fact row:
    ``keys + [station_name, side, departures, arrivals]``.

    ``side`` is 0 for the start and 1 for the end. With ``valid_only`` a
    side whose name is not a usable station is dropped.
    """
    d = demand()

    def entry(name_col, side, dep, arr):
        valid = is_valid_station(name_col) if valid_only else F.lit(True)
        return F.when(
            valid,
            F.struct(
                F.col(name_col).alias("station_name"),
                F.lit(side).alias("side"),
                dep.alias("departures"),
                arr.alias("arrivals"),
            ),
        )

    entries = F.array(
        entry("start_station_name", 0, d, F.lit(0).cast("long")),
        entry("end_station_name", 1, F.lit(0).cast("long"), d),
    )
    return facts.select(*keys, F.explode(entries).alias("_e")).where(F.col("_e").isNotNull()).select(
        *keys, "_e.*"
    )


def distinct_stations(facts: DataFrame) -> DataFrame:
    """Valid station names seen as origin or destination, as stored."""
    names = facts.select(F.explode(F.array("start_station_name", "end_station_name")).alias("station_name"))
    return names.where(is_valid_station("station_name")).distinct()


def station_count(facts: DataFrame) -> DataFrame:
    """Exact number of distinct valid station names."""
    return distinct_stations(facts).agg(F.count(F.lit(1)).alias("distinct_stations"))


def _top_named(facts: DataFrame, column: str, k: int) -> DataFrame:
    sums = (
        facts.where(is_valid_station(column))
        .groupBy(F.col(column).alias("station_name"))
        .agg(F.sum(demand()).alias("total_trips"))
    )
    return top_k(sums, k, [F.desc("total_trips"), F.asc("station_name")]).select("rank", "station_name", "total_trips")


def top_start_stations(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest origins; only the start name must be valid."""
    return _top_named(facts, "start_station_name", k)


def top_end_stations(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest destinations; only the end name must be valid."""
    return _top_named(facts, "end_station_name", k)


def top_routes(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest directed station pairs, round trips included."""
    sums = (
        facts.where(is_valid_station("start_station_name") & is_valid_station("end_station_name"))
        .groupBy("start_station_name", "end_station_name")
        .agg(F.sum(demand()).alias("total_trips"))
    )
    order = [F.desc("total_trips"), F.asc("start_station_name"), F.asc("end_station_name")]
    return top_k(sums, k, order).select("rank", "start_station_name", "end_station_name", "total_trips")


def station_flows(facts: DataFrame, keys=()) -> DataFrame:
    """Departures and arrivals per station (and ``keys``), names unfiltered.

    A null start name and a null end name stay apart, as two rows with a
    null station name.
    """
    sides = _sides(facts, list(keys), valid_only=False)
    null_side = F.when(F.col("station_name").isNull(), F.col("side"))
    return (
        sides.groupBy(*keys, "station_name", null_side.alias("_null_side"))
        .agg(F.sum("departures").alias("outgoing_trips"), F.sum("arrivals").alias("incoming_trips"))
        .drop("_null_side")
    )


def station_imbalance(facts: DataFrame, k: int = 10) -> DataFrame:
    """Stations with the largest gap between departures and arrivals."""
    flows = station_flows(facts).withColumn(
        "net_difference", F.col("outgoing_trips") - F.col("incoming_trips")
    ).withColumn("absolute_imbalance", F.abs("net_difference"))
    order = [F.desc("absolute_imbalance"), F.asc_nulls_last("station_name")]
    return top_k(flows, k, order, None).select(
        "station_name", "outgoing_trips", "incoming_trips", "net_difference", "absolute_imbalance"
    )


def station_bike_mix(facts: DataFrame, k: int = 10) -> DataFrame:
    """Electric and classic percentages at the k busiest origins."""
    sums = facts.groupBy("start_station_name").agg(
        F.sum(F.coalesce("electric_trips", F.lit(0))).alias("total_electric_trips"),
        F.sum(F.coalesce("classic_trips", F.lit(0))).alias("total_classic_trips"),
    )
    sums = sums.withColumn("total_trips", F.col("total_electric_trips") + F.col("total_classic_trips")).where(
        F.col("total_trips") != 0
    )
    sums = sums.withColumns(
        {
            "electric_share_percent": round_ratio_half_away("total_electric_trips", "total_trips", 100),
            "classic_share_percent": round_ratio_half_away("total_classic_trips", "total_trips", 100),
        }
    )
    return top_k(sums, k, [F.desc("total_trips"), F.asc_nulls_last("start_station_name")], None)


def peak_hour_routes(facts: DataFrame, hours: int = 3, k: int = 10) -> DataFrame:
    """The k busiest routes over the ``hours`` busiest hours of the day.

    The peak hours are a top-``hours`` list, so the semi join broadcasts at
    most ``hours`` rows.
    """
    hour_sums = facts.groupBy("hour").agg(F.sum(demand()).alias("t"))
    peak = top_k(hour_sums, hours, [F.desc("t"), F.asc("hour")], None).select("hour")
    in_peak = facts.join(F.broadcast(peak), "hour", "left_semi")
    sums = in_peak.groupBy("start_station_name", "end_station_name").agg(
        F.sum(demand()).alias("total_route_demand")
    )
    order = [F.desc("total_route_demand"), F.asc_nulls_last("start_station_name"), F.asc_nulls_last("end_station_name")]
    return top_k(sums, k, order, None)


def station_hour_net_flow(facts: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per valid station, date and hour."""
    sides = _sides(facts, ["date", "hour"], valid_only=True)
    flows = sides.groupBy("date", "hour", "station_name").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )
    return flows.withColumn("net_flow", F.col("departures") - F.col("arrivals"))


def station_rebalancing_need(facts: DataFrame) -> DataFrame:
    """Expected net outflow of bikes per valid station and hour of day.

    For every hour of day and station: departures and arrivals summed over
    the dated fact rows, the number of days the facts cover, and the mean
    net outflow per day (departures minus arrivals, divided by those days,
    so days without rides at the station count as zero). ``rank`` orders the
    stations within each hour by net outflow, largest first (ties by name):
    the top of an hour lists where a truck should bring bikes before it,
    the bottom where it should collect them. Each hour ranks at most one row
    per station.
    """
    dated = facts.where(F.col("date").isNotNull() & F.col("hour").isNotNull())
    days = dated.select(F.count_distinct("date")).scalar()
    flows = (
        _sides(dated, ["hour"], valid_only=True)
        .groupBy("hour", "station_name")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
        .withColumn("net_outflow", F.col("departures") - F.col("arrivals"))
    )
    order = Window.partitionBy("hour").orderBy(F.desc("net_outflow"), F.asc("station_name"))
    return flows.select(
        "hour",
        F.row_number().over(order).alias("rank"),
        "station_name",
        "departures",
        "arrivals",
        days.alias("days"),
        (F.col("net_outflow") / days).alias("expected_net_outflow"),
    )


def daily_station_imbalance(facts: DataFrame) -> DataFrame:
    """Departures minus arrivals per valid station and date."""
    sides = _sides(facts, ["date"], valid_only=True)
    flows = sides.groupBy("date", "station_name").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )
    net = F.col("departures") - F.col("arrivals")
    return flows.withColumn("net_flow", net).withColumn("absolute_imbalance", F.abs(net))


def route_duration_stats(facts: DataFrame) -> DataFrame:
    """Per valid directed route: rows, trips, trip-weighted mean duration
    (null without trips) and the range of the rows' mean durations."""
    d = demand()
    rows = facts.where(is_valid_station("start_station_name") & is_valid_station("end_station_name"))
    stats = rows.groupBy("start_station_name", "end_station_name").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum(d).alias("total_trips"),
        F.sum(F.col("avg_duration_min") * d).alias("_weighted"),
        F.min("avg_duration_min").alias("min_avg_duration_min"),
        F.max("avg_duration_min").alias("max_avg_duration_min"),
    )
    return stats.select(
        "start_station_name",
        "end_station_name",
        "fact_rows",
        "total_trips",
        F.try_divide(F.col("_weighted"), F.col("total_trips")).alias("weighted_avg_duration_min"),
        "min_avg_duration_min",
        "max_avg_duration_min",
    )


def station_weekday_hour_profile(facts: DataFrame) -> DataFrame:
    """Average trips per weekday and hour for each valid origin.

    The divisor is the number of distinct dates of that weekday in the whole
    table, including dates on which the station saw no ride.
    """
    sums = (
        facts.where(is_valid_station("start_station_name"))
        .groupBy("start_station_name", "day_of_week", "hour")
        .agg(F.sum(demand()).alias("total_trips"))
    )
    days = facts.groupBy("day_of_week").agg(F.count_distinct("date").alias("_dates"))
    out = sums.join(days, "day_of_week", "left")
    return out.select(
        "start_station_name",
        "day_of_week",
        "hour",
        "total_trips",
        F.try_divide(F.col("total_trips").cast("double"), F.col("_dates")).alias("avg_trips_per_day"),
    )


def busiest_station_per_hour(facts: DataFrame) -> DataFrame:
    """The valid origin with the most trips in each hour of the day."""
    sums = (
        facts.where(is_valid_station("start_station_name"))
        .groupBy("hour", "start_station_name")
        .agg(F.sum(demand()).alias("total_trips"))
    )
    return best_per_group(
        sums, ["hour"], [-F.col("total_trips"), F.col("start_station_name")], ["start_station_name", "total_trips"]
    )


def monthly_top_start_stations(facts: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest valid origins in each calendar month."""
    sums = (
        facts.where(is_valid_station("start_station_name"))
        .groupBy(F.date_format("date", "yyyy-MM").alias("year_month"), F.col("start_station_name").alias("station_name"))
        .agg(F.sum(demand()).alias("total_trips"))
    )
    ranked = top_k_per_group(sums, ["year_month"], k, [F.desc("total_trips"), F.asc("station_name")])
    return ranked.select("year_month", "rank", "station_name", "total_trips")


def _station_hour_departures(facts: DataFrame) -> DataFrame:
    """``(date, hour, start_station_name, d)``: departures per valid origin
    and hour, only where the station has rows in that hour."""
    return (
        facts.where(is_valid_station("start_station_name"))
        .groupBy("date", "hour", "start_station_name")
        .agg(F.sum(demand()).alias("d"))
    )


def station_hour_demand_exact_quartiles(facts: DataFrame) -> DataFrame:
    """Exact lower quartiles of hourly departures per valid origin.

    Same columns as ``station_hour_demand_quantiles``, but p25, p50 and p75
    are the exact lower quantiles (the smallest value with at least that
    share of the station's hours at or below it). They are found by bucket
    narrowing, so only bucket counts cross the shuffle and no station's
    hours are gathered into one task. The station-hour table is written to
    the shared checkpoint folder once, since every narrowing round reads it.
    """
    per_hour = cut_lineage(_station_hour_departures(facts))
    stats = per_hour.groupBy("start_station_name").agg(
        F.count(F.lit(1)).alias("station_hours"), F.max("d").alias("max_demand")
    )
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        quantile = lower_quantiles(per_hour, ["start_station_name"], "d", q, name)
        stats = stats.join(quantile.withColumn(name, F.col(name).cast("long")), "start_station_name", "left")
    return stats.select("start_station_name", "station_hours", "p25", "p50", "p75", "max_demand")


def station_hour_demand_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of hourly departures per valid origin.

    ``percentile_approx`` keeps a bounded sketch per station, so a station
    with a third of all rides costs no more memory than any other; its rank
    error is at most n / ``accuracy``.
    """
    stats = _station_hour_departures(facts).groupBy("start_station_name").agg(
        F.count(F.lit(1)).alias("station_hours"),
        F.percentile_approx("d", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("d").alias("max_demand"),
    )
    return stats.select(
        "start_station_name",
        "station_hours",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max_demand",
    )
