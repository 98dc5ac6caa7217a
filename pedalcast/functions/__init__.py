"""Column-expression builders used across the operators.

Each helper returns a ``pyspark.sql.Column`` made only of Spark built-in
expressions, so it stays inside whole-stage code generation.
"""

from pedalcast.functions.calendar import day_name
from pedalcast.functions.hashing import hash_bucket, hash_sampled
from pedalcast.functions.numbers import demand, round2_decimal, round_ratio_half_away
from pedalcast.functions.ordering import least_row_fields, least_row_key
from pedalcast.functions.text import (
    is_valid_station,
    jvm_trim,
    lower_rider_type,
    strip_blank,
)
from pedalcast.functions.times import (
    epoch_seconds,
    parse_ride_time,
    utc_date,
    utc_hour,
    utc_hour_start,
)

__all__ = [
    "day_name",
    "demand",
    "epoch_seconds",
    "hash_bucket",
    "hash_sampled",
    "is_valid_station",
    "jvm_trim",
    "least_row_fields",
    "least_row_key",
    "lower_rider_type",
    "parse_ride_time",
    "round2_decimal",
    "round_ratio_half_away",
    "strip_blank",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
]
