"""Continuous ingestion of delivered ride files.

Two chained streaming queries:

1. ``run_ride_stream`` watches a landing folder. Files are taken oldest
   first, about a gigabyte per trigger, each row is validated, every ride_id
   is appended once to an append-only clean ride table, and invalid rows go
   to a quarantine table. Within a micro-batch the earliest delivery of a
   ride wins (ties: least by the ride columns); rides already in the table
   from earlier micro-batches are skipped with an anti join on ride_id.
2. ``run_departures_stream`` reads the clean table as a stream and keeps
   departures per UTC start hour and start station in Spark's checkpointed
   state store. Every micro-batch publishes them as a table with one row per
   hour and station. There is no watermark, so late rides are counted in their
   own hour, never dropped; state and table grow with stations and hours, not
   with rides.

Each micro-batch writes into its own ``batch-<id>`` folder. A folder that a
finished attempt completed (``_SUCCESS`` present) is never rewritten, and a
partial one is overwritten, so a restart after a stop neither loses nor
repeats rides; progress itself lives in each query's checkpoint folder.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from pedalcast.functions import least_row_fields, parse_ride_time, strip_blank, utc_hour_start
from pedalcast.operators.cleaning import duration_minutes, duration_ok
from pedalcast.operators.integration import sortable_micros
from pedalcast.schemas import RIDE_COLUMNS, CLEAN_RIDE_SCHEMA
from pedalcast.sources import publish_table, read_latest

LANDED_RIDE_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in RIDE_COLUMNS]
    + [StructField("source_file", StringType(), True), StructField("file_modified_at", TimestampNTZType(), True)]
)

STREAM_REQUIRED = ["ride_id", "started_at", "ended_at", "start_station_name", "end_station_name", "member_casual"]
CLEAN_STREAM_COLUMNS = RIDE_COLUMNS + ["trip_duration_min", "source_file"]

#: Files taken together. Every micro-batch looks up its rides among all earlier
#: ones, so many small batches would read the clean table again and again.
BYTES_PER_TRIGGER = 1 << 30


def _batch_dir(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch-{batch_id:09d}")


def _read_batches(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """Completed batch folders of an ingestion table, or None if none yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(posixpath.join(root, "batch-*"))
    except AnalysisException:
        return None


def _batch_done(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(posixpath.join(path, "_SUCCESS"))
        return True
    except AnalysisException:
        return False


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    path = _batch_dir(root, batch_id)
    if _batch_done(df.sparkSession, path):
        return
    df.write.mode("overwrite").parquet(path)


def validate_stream_rows(rows: DataFrame) -> DataFrame:
    """Normalise delivered rows and flag the valid ones.

    Adds ``_valid`` and ``_reason``; text is trimmed of spaces and tabs with
    empty text as null, the rider type lower-cased, both times parsed and the
    duration computed.
    """
    norm = rows.withColumns({c: strip_blank(c) for c in RIDE_COLUMNS})
    norm = norm.withColumn("member_casual", F.lower("member_casual"))
    times = F.struct(parse_ride_time("started_at").alias("_start"), parse_ride_time("ended_at").alias("_end"))
    norm = norm.select("*", F.inline(F.array(times))).withColumn("trip_duration_min", duration_minutes("_start", "_end"))
    missing = F.lit(False)
    for c in STREAM_REQUIRED:
        missing = missing | F.col(c).isNull()
    reason = (
        F.when(missing, F.lit("missing_required"))
        .when(F.col("_start").isNull() | F.col("_end").isNull(), F.lit("unparsed_time"))
        .when(~duration_ok("trip_duration_min"), F.lit("bad_duration"))
    )
    return norm.withColumn("_reason", reason).withColumn("_valid", F.col("_reason").isNull())


def _first_delivery(valid: DataFrame) -> DataFrame:
    """One row per ride_id: earliest delivery, then least by the ride columns
    (times compared as parsed), then source file."""
    parsed = {"started_at": F.col("_start"), "ended_at": F.col("_end")}
    order = F.struct(
        sortable_micros(valid, "file_modified_at").alias("_at"),
        *least_row_fields([(c, parsed.get(c, F.col(c))) for c in RIDE_COLUMNS[1:]]),
        F.col("source_file"),
        F.col("trip_duration_min"),
    )
    best = valid.groupBy("ride_id").agg(F.min(order).alias("_w"))
    return best.select("ride_id", *[F.col("_w")[c].alias(c) for c in CLEAN_STREAM_COLUMNS if c != "ride_id"])


def _on_every_core(batch: DataFrame) -> DataFrame:
    """Deal the rows out again if they lie in fewer partitions than tasks can
    run at once, as those of a file that cannot be split do."""
    cores = batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() >= cores:
        return batch
    return batch.repartition(cores, "ride_id", "started_at", "start_station_name")


def _ingest_batch(table_dir: str, quarantine_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = validate_stream_rows(_on_every_core(batch)).persist(StorageLevel.DISK_ONLY)
        fresh = _first_delivery(checked.where("_valid"))
        earlier = _read_batches(spark, table_dir)
        if earlier is not None:
            seen = earlier.where(F.col("ingest_batch") < batch_id).select("ride_id")
            fresh = fresh.join(seen, "ride_id", "left_anti")
        _write_batch(fresh.withColumn("ingest_batch", F.lit(batch_id).cast("long")), table_dir, batch_id)
        bad = checked.where(~F.col("_valid")).select(
            *[F.col(c) for c in RIDE_COLUMNS], "source_file", "file_modified_at", F.col("_reason").alias("reason")
        )
        _write_batch(bad, quarantine_dir, batch_id)
        checked.unpersist()

    return handle


def _raw_stream(spark: SparkSession, landing_dir: str, file_format: str, bytes_per_trigger: int) -> DataFrame:
    reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_trigger).option("latestFirst", "false")
    if file_format == "csv":
        stream = (
            reader.schema(StructType([StructField(c, StringType(), True) for c in RIDE_COLUMNS]))
            .option("header", "true")
            .option("mode", "PERMISSIVE")
            .csv(landing_dir)
            .withColumns(
                {
                    "source_file": F.col("_metadata.file_name"),
                    "file_modified_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
                }
            )
        )
    else:
        stream = reader.schema(LANDED_RIDE_SCHEMA).parquet(landing_dir)
    return stream


def run_ride_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    file_format: str = "parquet",
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
    available_now: bool = True,
):
    """Start the clean-ride ingestion; returns the StreamingQuery.

    With ``available_now`` the query processes every file present and stops.
    """
    writer = (
        _raw_stream(spark, landing_dir, file_format, bytes_per_trigger)
        .writeStream.foreachBatch(_ingest_batch(table_dir, quarantine_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def clean_ride_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The append-only clean ride table written by ``run_ride_stream``."""
    schema = StructType(list(CLEAN_RIDE_SCHEMA.fields) + [StructField("source_file", StringType(), True),
                                                          StructField("ingest_batch", LongType(), True)])
    df = _read_batches(spark, table_dir, schema)
    if df is None:
        return spark.createDataFrame([], schema).select(*CLEAN_STREAM_COLUMNS)
    return df.select(*CLEAN_STREAM_COLUMNS)


def _publish_departures(out_dir: str):
    def handle(counts: DataFrame, batch_id: int) -> None:
        publish_table(counts, out_dir)

    return handle


def run_departures_stream(spark: SparkSession, table_dir: str, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True):
    """Count departures per UTC start hour and start station from the clean
    ride table, keeping the counts in checkpointed streaming state."""
    schema = StructType(list(CLEAN_RIDE_SCHEMA.fields) + [StructField("source_file", StringType(), True),
                                                          StructField("ingest_batch", LongType(), True)])
    rides = spark.readStream.schema(schema).parquet(posixpath.join(table_dir, "batch-*"))
    counts = rides.groupBy(
        utc_hour_start("started_at").alias("hour_start"), F.col("start_station_name")
    ).agg(F.count(F.lit(1)).alias("departures"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_publish_departures(out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def departures_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current departures, one row per hour and station."""
    try:
        return read_latest(spark, f"{out_dir}.versions")
    except FileNotFoundError:
        return spark.createDataFrame([], "hour_start timestamp, start_station_name string, departures bigint")


def stream_clean_rides(spark: SparkSession, landing_dir: str, work_dir: str, file_format: str = "parquet") -> DataFrame:
    """Ingest every file in ``landing_dir`` and return the clean ride table.

    ``work_dir`` holds the clean table, the quarantine table and the
    checkpoint; rerunning continues from the checkpoint.
    """
    q = run_ride_stream(
        spark,
        landing_dir,
        posixpath.join(work_dir, "clean_rides"),
        posixpath.join(work_dir, "quarantine"),
        posixpath.join(work_dir, "checkpoints", "clean_rides"),
        file_format,
    )
    q.awaitTermination()
    return clean_ride_table(spark, posixpath.join(work_dir, "clean_rides"))


def stream_station_hour_departures(spark: SparkSession, landing_dir: str, work_dir: str,
                                   file_format: str = "parquet") -> DataFrame:
    """Ingest every file in ``landing_dir``, then bring the departures table
    up to date and return it."""
    stream_clean_rides(spark, landing_dir, work_dir, file_format)
    q = run_departures_stream(
        spark,
        posixpath.join(work_dir, "clean_rides"),
        posixpath.join(work_dir, "departures"),
        posixpath.join(work_dir, "checkpoints", "departures"),
    )
    q.awaitTermination()
    return departures_table(spark, posixpath.join(work_dir, "departures"))
