"""Table layouts shared by the readers, cleaners and analyses."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The thirteen columns of a delivered ride file, in file order.
RIDE_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]

# Columns a ride cannot do without; a row missing any of them is dropped.
REQUIRED_RIDE_COLUMNS = [
    "ride_id",
    "started_at",
    "ended_at",
    "start_station_name",
    "end_station_name",
]

# Columns whose nulls the quality report tracks before and after cleaning.
NULL_REPORT_COLUMNS = REQUIRED_RIDE_COLUMNS + ["rideable_type", "member_casual"]

# Delivery metadata carried next to the ride columns in the landed tables.
DELIVERY_COLUMNS = ["source_file", "file_modified_at"]

RAW_RIDE_SCHEMA = StructType([StructField(c, StringType(), True) for c in RIDE_COLUMNS])

CLEAN_RIDE_SCHEMA = StructType(
    [
        StructField(c, TimestampType() if c in ("started_at", "ended_at") else StringType(), True)
        for c in RIDE_COLUMNS
    ]
    + [StructField("trip_duration_min", DoubleType(), True)]
)

# Hourly origin-destination facts, in published column order.
FACT_COLUMNS = [
    "date",
    "hour",
    "start_station_name",
    "start_station_name_idx",
    "end_station_name",
    "end_station_name_idx",
    "member_casual",
    "member_casual_idx",
    "classic_trips",
    "electric_trips",
    "avg_duration_min",
    "day_of_week",
    "is_weekend",
]

FACT_SCHEMA = StructType(
    [
        StructField("date", DateType(), True),
        StructField("hour", IntegerType(), True),
        StructField("start_station_name", StringType(), True),
        StructField("start_station_name_idx", IntegerType(), True),
        StructField("end_station_name", StringType(), True),
        StructField("end_station_name_idx", IntegerType(), True),
        StructField("member_casual", StringType(), True),
        StructField("member_casual_idx", IntegerType(), True),
        StructField("classic_trips", LongType(), True),
        StructField("electric_trips", LongType(), True),
        StructField("avg_duration_min", DoubleType(), True),
        StructField("day_of_week", IntegerType(), True),
        StructField("is_weekend", IntegerType(), True),
    ]
)

# The three categorical columns that get frequency-ranked integer codes.
CATEGORY_COLUMNS = ["start_station_name", "end_station_name", "member_casual"]
