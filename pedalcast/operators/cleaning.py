"""Cleaning delivered rides into one valid ride per ride_id.

The main cleaner (``clean_rides``) runs, in order:

1. trim spaces and tabs from every text column, empty text becomes null;
2. drop rows missing a required column;
3. lower-case the rider type (station names keep case and Unicode form);
4. impute a missing rider type with its most frequent value;
5. keep one row per ride_id, the least by the other twelve ride columns;
6. parse both times and drop rows where either fails;
7. compute the duration in minutes and keep 0 < duration < 1440.

Deduplication is a grouped ``min`` over a nulls-last ordering struct, which
Spark runs as a partial aggregate before the shuffle: a ride_id repeated
millions of times is reduced on the map side instead of landing whole in one
task. Rides whose id is not repeated are left where they are. The mode used for imputation is a scalar subquery, computed once and
inlined as a value, so no cross join is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions import (
    epoch_seconds,
    least_row_key,
    parse_ride_time,
    strip_blank,
)
from pedalcast.operators.repeats import in_many_files, split_repeated
from pedalcast.schemas import RIDE_COLUMNS, REQUIRED_RIDE_COLUMNS

# Duration bounds in minutes; both are exclusive.
MIN_DURATION_MIN = 0.0
MAX_DURATION_MIN = 1440.0

OUTPUT_COLUMNS = RIDE_COLUMNS + ["trip_duration_min"]


def normalize_blanks(df: DataFrame, columns=None) -> DataFrame:
    """Step 1: trim spaces and tabs from text columns; empty text becomes null."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: strip_blank(c) for c in columns})


def drop_missing(df: DataFrame, columns=REQUIRED_RIDE_COLUMNS) -> DataFrame:
    """Step 2: drop rows with a null in any of ``columns``."""
    return df.na.drop(how="any", subset=list(columns))


def lower_rider_type(df: DataFrame, column: str = "member_casual") -> DataFrame:
    """Step 3: lower-case the rider type."""
    return df.withColumn(column, F.lower(column))


def column_mode(df: DataFrame, column: str) -> DataFrame:
    """Most frequent non-null value of ``column`` and its count.

    One row ``(mode_value, mode_count)``, ties to the smallest value in binary
    order; no row when the column has no value. The grouped counts are
    partially aggregated per task, and only the distinct values meet in the
    final top-1.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("mode_value"))
        .agg(F.count(F.lit(1)).alias("mode_count"))
        .orderBy(F.desc("mode_count"), F.asc("mode_value"))
        .limit(1)
    )


def impute_mode(df: DataFrame, column: str = "member_casual", source: DataFrame | None = None) -> DataFrame:
    """Step 4: fill nulls in ``column`` with its mode over ``source`` (default ``df``).

    Rows are unchanged when no value exists.
    """
    mode = column_mode(source if source is not None else df, column).select("mode_value")
    return df.withColumn(column, F.coalesce(F.col(column), mode.scalar()))


def keep_least_per_key(df: DataFrame, key: str = "ride_id", order_columns=None, count_as: str | None = None, then=()) -> DataFrame:
    """Step 5: one row per ``key``, the least by ``order_columns`` (nulls last).

    ``order_columns`` defaults to every other column in frame order, so the
    survivor is fully determined by the data. ``count_as`` adds the number of
    input rows of the key. Columns in ``then`` settle ties, nulls first. Of a
    table in many files, only rows of repeated keys are moved and compared.
    """
    if order_columns is None:
        order_columns = [c for c in df.columns if c != key]
    if in_many_files(df):
        single, repeated = split_repeated(df, key)
        counted = [F.lit(1).cast("long").alias(count_as)] if count_as else []
        return single.select(key, *order_columns, *then, *counted).unionByName(
            _least_rows(repeated, key, order_columns, count_as, then)
        )
    return _least_rows(df, key, order_columns, count_as, then)


def _least_rows(df: DataFrame, key: str, order_columns, count_as: str | None, then) -> DataFrame:
    aggs = [F.min(least_row_key(order_columns, [(c, F.col(c)) for c in then])).alias("_least")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col("_least")[c].alias(c) for c in order_columns]
    cols += [F.col("_least")[c].alias(c) for c in then]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def parse_times(df: DataFrame, columns=("started_at", "ended_at")) -> DataFrame:
    """Step 6a: parse time text to timestamps (null when invalid).

    The times are generated as a row of their own, since Spark would otherwise
    parse them again in every later filter and column that uses them.
    """
    parsed = F.inline(F.array(F.struct(*[parse_ride_time(c).alias(c) for c in columns])))
    return df.select(*[c for c in df.columns if c not in columns], parsed).select(*df.columns)


def drop_unparsed(df: DataFrame, columns=("started_at", "ended_at")) -> DataFrame:
    """Step 6b: drop rows where either time failed to parse."""
    return df.na.drop(how="any", subset=list(columns))


def duration_minutes(start="started_at", end="ended_at"):
    """Whole-second difference of the two times, in minutes."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(60.0)


def add_duration(df: DataFrame) -> DataFrame:
    """Step 7a: add ``trip_duration_min``."""
    return df.withColumn("trip_duration_min", duration_minutes())


def duration_ok(column: str = "trip_duration_min", lo: float = MIN_DURATION_MIN, hi: float = MAX_DURATION_MIN):
    """lo < duration < hi; both bounds exclusive."""
    return (F.col(column) > F.lit(lo)) & (F.col(column) < F.lit(hi))


def filter_duration(df: DataFrame, lo: float = MIN_DURATION_MIN, hi: float = MAX_DURATION_MIN) -> DataFrame:
    """Step 7b: keep rides with lo < duration < hi."""
    return df.where(duration_ok(lo=lo, hi=hi))


def prepare_for_dedup(raw: DataFrame) -> DataFrame:
    """Steps 1-4 of the main cleaner, on the thirteen ride columns."""
    staged = lower_rider_type(drop_missing(normalize_blanks(raw.select(*RIDE_COLUMNS))))
    return impute_mode(staged)


def deduplicated_rides(raw: DataFrame, count_as: str | None = None) -> DataFrame:
    """Steps 1-5 of the main cleaner: one row per ride_id, times still text."""
    return keep_least_per_key(prepare_for_dedup(raw), "ride_id", RIDE_COLUMNS[1:], count_as=count_as)


def clean_deduplicated(unique: DataFrame) -> DataFrame:
    """Steps 6-7 of the main cleaner on the output of ``deduplicated_rides``."""
    rides = filter_duration(add_duration(drop_unparsed(parse_times(unique))))
    return rides.select(*OUTPUT_COLUMNS)


def clean_rides(raw: DataFrame) -> DataFrame:
    """Main cleaner: one valid ride per ride_id with UTC times and a duration."""
    return clean_deduplicated(deduplicated_rides(raw))


def deduplicated_strict(raw: DataFrame) -> DataFrame:
    """One row per ride_id for the strict cleaner, with its copies in ``_copies``."""
    staged = drop_missing(normalize_blanks(raw.select(*RIDE_COLUMNS)), REQUIRED_RIDE_COLUMNS + ["member_casual"])
    return keep_least_per_key(staged, "ride_id", RIDE_COLUMNS[1:], count_as="_copies")


def clean_rides_strict(raw: DataFrame) -> DataFrame:
    """Strict cleaner: drops rides without a rider type instead of imputing.

    Order: trim, require six columns (rider type included), one row per
    ride_id (rider type not yet lower-cased), parse, duration, then
    lower-case the rider type.
    """
    return lower_rider_type(clean_deduplicated(deduplicated_strict(raw)))


def clean_rides_strict_counted(raw: DataFrame) -> tuple[DataFrame, Observation]:
    """The strict cleaner's rides, and the rows left after each of its stages,
    which are counted while the rides are written."""
    checked = add_duration(parse_times(deduplicated_strict(raw)))
    parsed = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    counts = Observation()
    counted = checked.observe(
        counts,
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("required_columns"),
        F.count(F.lit(1)).alias("deduplication"),
        F.count(F.when(parsed, 1)).alias("parsing"),
        F.count(F.when(parsed & duration_ok(), 1)).alias("duration"),
    )
    return lower_rider_type(filter_duration(drop_unparsed(counted)).select(*OUTPUT_COLUMNS)), counts


def strict_stage_counts(spark: SparkSession, total_input: int, counts: dict) -> DataFrame:
    """``(stage_no, stage, row_count, removed)`` for input, required columns,
    deduplication, parsing and duration, from the number of delivered rows and
    the counts of ``clean_rides_strict_counted``."""
    stages = ["input", "required_columns", "deduplication", "parsing", "duration"]
    totals = {"input": total_input, **counts}
    return _stage_rows(spark.range(1).select(*[F.lit(totals[name]).alias(name) for name in stages]), stages)


def _stage_rows(totals: DataFrame, stages) -> DataFrame:
    """Unpivot one row of cumulative counts into (stage_no, stage, row_count, removed)."""
    entries = []
    for i, name in enumerate(stages):
        previous = F.col(stages[i - 1]) if i else F.col(name)
        entries.append(
            F.struct(
                F.lit(i + 1).alias("stage_no"),
                F.lit(name).alias("stage"),
                F.col(name).cast("long").alias("row_count"),
                (previous - F.col(name)).cast("long").alias("removed"),
            )
        )
    return totals.select(F.inline(F.array(*entries)))
