"""Structured Streaming ingestion of delivered ride files."""

from pedalcast.streaming.ingest import (
    departures_table,
    run_departures_stream,
    run_ride_stream,
    stream_clean_rides,
    stream_station_hour_departures,
)

__all__ = [
    "departures_table",
    "run_departures_stream",
    "run_ride_stream",
]
