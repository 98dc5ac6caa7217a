"""Demand analyses over the published hourly fact table.

Each job reads ``hour_facts`` from the input folder and returns the
analysis as a lazy DataFrame; only the columns an analysis uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalcast.operators import facts as fact_ops
from pedalcast.operators import hours, leaders, quality, riders, stations
from pedalcast.plans.common import hour_facts, job_output, report
from pedalcast.schemas import CATEGORY_COLUMNS
from pedalcast.sources import write_table


def top_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest hours of the day."""
    return hours.top_hours(hour_facts(spark, folder), 10)


def top_hours_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Top five hours for weekdays and for weekends."""
    return hours.top_hours_by_day_type(hour_facts(spark, folder), 5)


def top_hours_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Top five hours within each day of the week."""
    return hours.top_hours_by_day(hour_facts(spark, folder), 5)


def top_days_with_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest days of the week with their busiest hour."""
    return hours.top_days_with_peak_hour(hour_facts(spark, folder), 3)


def day_type_rank_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend and weekday top-five hours side by side."""
    return hours.day_type_rank_grid(hour_facts(spark, folder), 5)


def day_rank_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Top-five hours per day of the week as a grid."""
    return hours.day_rank_grid(hour_facts(spark, folder), 5)


def stable_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose demand varies least across the days of the week."""
    return hours.stable_hours(hour_facts(spark, folder), 10)


def unstable_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose demand varies most across the days of the week."""
    return hours.unstable_hours(hour_facts(spark, folder), 10)


def bike_mix_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Bike-type totals and percentages per day of the week."""
    return hours.bike_mix_by_day(hour_facts(spark, folder))


def daily_total_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily demand series."""
    return hours.daily_total_demand(hour_facts(spark, folder))


def monthly_bike_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Bike-type totals and electric percentage per month."""
    return hours.monthly_bike_mix(hour_facts(spark, folder))


def rider_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, bike mix and weighted mean duration per rider type."""
    return riders.rider_summary(hour_facts(spark, folder))


def rider_weekend_share(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend share of each rider type's trips."""
    return riders.rider_weekend_share(hour_facts(spark, folder))


def rider_electric_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rider types ranked by electric share."""
    return riders.rider_electric_share(hour_facts(spark, folder), 2)


def rider_segment_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct rider segments."""
    return riders.rider_segment_count(hour_facts(spark, folder))


def rider_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics per rider type with the exact lower median."""
    return riders.rider_duration_stats(hour_facts(spark, folder), exact=True)


def rider_duration_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics per rider type with an approximate median."""
    return riders.rider_duration_stats(hour_facts(spark, folder), exact=False)


def top_routes_by_rider_type(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest routes for each rider type."""
    return riders.top_routes_by_rider_type(hour_facts(spark, folder), 5)


def round_trip_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each rider type's trips that return to their start."""
    return riders.round_trip_share(hour_facts(spark, folder))


def rider_type_route_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Member and casual trips and shares per route, to find the routes
    where casual riders dominate."""
    return riders.rider_type_route_overlap(hour_facts(spark, folder))


def rider_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each rider type's trips spread over the hours of the day."""
    return riders.rider_hourly_profile(hour_facts(spark, folder))


def distinct_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Valid station names seen as origin or destination."""
    return stations.distinct_stations(hour_facts(spark, folder))


def station_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct valid stations."""
    return stations.station_count(hour_facts(spark, folder))


def top_start_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest origins."""
    return stations.top_start_stations(hour_facts(spark, folder), 10)


def top_end_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest destinations."""
    return stations.top_end_stations(hour_facts(spark, folder), 10)


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest directed routes."""
    return stations.top_routes(hour_facts(spark, folder), 10)


def station_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stations with the largest departure-arrival gap."""
    return stations.station_imbalance(hour_facts(spark, folder), 10)


def station_bike_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Bike-type percentages at the ten busiest origins."""
    return stations.station_bike_mix(hour_facts(spark, folder), 10)


def peak_hour_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest routes during the three busiest hours."""
    return stations.peak_hour_routes(hour_facts(spark, folder), 3, 10)


def station_hour_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Departures, arrivals and net flow per station, date and hour."""
    return stations.station_hour_net_flow(hour_facts(spark, folder))


def daily_station_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Departures minus arrivals per station and date."""
    return stations.daily_station_imbalance(hour_facts(spark, folder))


def route_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and duration statistics per directed route."""
    return stations.route_duration_stats(hour_facts(spark, folder))


def station_weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average trips per weekday and hour for each origin."""
    return stations.station_weekday_hour_profile(hour_facts(spark, folder))


def busiest_station_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest origin in each hour of the day."""
    return stations.busiest_station_per_hour(hour_facts(spark, folder))


def monthly_top_start_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest origins per month."""
    return stations.monthly_top_start_stations(hour_facts(spark, folder), 5)


def station_hour_demand_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of hourly departures per origin."""
    return stations.station_hour_demand_quantiles(hour_facts(spark, folder))


def station_hour_demand_exact_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of hourly departures per origin, for dock sizing
    where an approximate rank is not good enough."""
    return stations.station_hour_demand_exact_quartiles(hour_facts(spark, folder))


def station_rebalancing_need(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily net outflow per station and hour of day, ranked within
    each hour, to plan truck runs between stations."""
    return stations.station_rebalancing_need(hour_facts(spark, folder))


def demand_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The seven headline winners."""
    return leaders.demand_leaders(hour_facts(spark, folder))


def category_code_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the three frequency-ranked category dictionaries."""
    return fact_ops.category_dictionaries(hour_facts(spark, folder), CATEGORY_COLUMNS)


def coerce_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table as fully non-null records; reports the records loaded."""
    out = quality.coerce_facts(hour_facts(spark, folder))
    written = write_table(out, job_output(spark, folder, "coerced_facts"))
    report("coerce_facts_records", written.groupBy().count())
    return written


def validate_hour_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per published rule; failing rows go to a quarantine table."""
    facts = hour_facts(spark, folder)
    write_table(quality.failing_fact_rows(facts), job_output(spark, folder, "hour_facts_quarantine"))
    return quality.validate_hour_facts(facts)
