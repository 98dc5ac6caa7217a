"""Preparation jobs over delivered rides: integrate, clean, quarantine,
report on quality, sample and build the hourly fact table."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.operators import cleaning, corrections, facts, integration, quality, sampling
from pedalcast.plans.common import job_output, report, ride_fixes, rides
from pedalcast.schemas import DELIVERY_COLUMNS, RIDE_COLUMNS
from pedalcast.sources import publish_table, read_latest, write_table
from pedalcast.sources.csv import read_csv, write_csv

STUDY_START = quality.STUDY_START
STUDY_END = quality.STUDY_END
SAMPLE_FRACTION = 0.30
SAMPLE_SEED = 42
#: Name under which the fact file is published.
FACT_FILE = "transformedData.csv"


class ReconciliationError(RuntimeError):
    """The integrated table does not hold exactly the delivered rows."""


def integrate_ride_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union every delivered monthly file into one integrated table and
    reconcile row counts per monthly batch against the combined total.

    The integrated table is written (overwritten on rerun), counted back and
    compared with the per-batch counts of the input; a difference fails the
    run.
    """
    delivered = rides(spark, folder).select(*RIDE_COLUMNS, "source_file")
    integrated = publish_table(delivered, job_output(spark, folder, "integrated_rides"))
    reconciled = integration.reconcile_counts(integration.batch_counts(delivered), integrated)
    rows = report("integrate_ride_batches", reconciled)
    if any(r["difference"] != 0 for r in rows):
        raise ReconciliationError(f"integrated row count differs from the batches: {rows}")
    return spark.createDataFrame(rows, reconciled.schema)


def integrate_ride_files(spark: SparkSession, paths, out: str) -> DataFrame:
    """The same integration for delivered CSV files: read them with the fixed
    text schema bound by position, write the integrated table to ``out`` and
    return the reconciliation (failing on any difference)."""
    from pedalcast.sources import read_rides_csv

    delivered = read_rides_csv(spark, paths).select(*RIDE_COLUMNS, "source_file")
    integrated = publish_table(delivered, out)
    reconciled = integration.reconcile_counts(integration.batch_counts(delivered), integrated)
    rows = reconciled.collect()
    if any(r["difference"] != 0 for r in rows):
        raise ReconciliationError(f"integrated row count differs from the batches: {rows}")
    return spark.createDataFrame(rows, reconciled.schema)


def clean_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Main cleaner: one valid ride per ride_id with UTC times and duration.

    Also reports the null counts of the key columns before and after and the
    unparsed start and end times, and writes the cleaned table. The rides
    are deduplicated once; the cleaned table and the parse report both read
    that written table.
    """
    raw = rides(spark, folder)
    unique = write_table(cleaning.deduplicated_rides(raw), job_output(spark, folder, "clean_rides_unique"))
    clean = publish_table(cleaning.clean_deduplicated(unique), job_output(spark, folder, "clean_rides"))
    report("ride_null_report", quality.ride_null_report(raw, clean))
    report("timestamp_parse_failures", quality.parse_failures_after_dedup(unique))
    return clean


def clean_rides_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-alone strict cleaner: drops rides without a rider type.

    Reports rows left after each stage, counted on the way, and writes the
    cleaned table.
    """
    raw = rides(spark, folder)
    clean, counts = cleaning.clean_rides_strict_counted(raw)
    published = publish_table(clean, job_output(spark, folder, "clean_rides_strict"))
    report("strict_stage_counts", cleaning.strict_stage_counts(spark, raw.count(), counts.get))
    return published


def quarantine_bad_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row the main cleaner removes, with the first reason,
    written beside the cleaned table."""
    out = quality.quarantine_rides(rides(spark, folder))
    return publish_table(out, job_output(spark, folder, "quarantine_rides"))


def upsert_ride_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge re-delivered corrections so each ride_id holds its most recent
    version; writes the merged table (rerunning leaves it unchanged)."""
    merged = integration.upsert_ride_fixes(rides(spark, folder), ride_fixes(spark, folder))
    return publish_table(merged, job_output(spark, folder, "rides_merged"))


def republish_corrected_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Carry corrections through to the published facts; returns and writes the
    facts that they change.

    Both versions of the facts are written first, side by side, and the comparison
    reads that table. The published facts are replaced last, from the inputs alone, so a
    run that was stopped can be started again.
    """
    delivered, fixes = rides(spark, folder), ride_fixes(spark, folder)
    merged = publish_table(integration.upsert_ride_fixes(delivered, fixes), job_output(spark, folder, "rides_merged"))
    both = corrections.paired_facts(integration.latest_version(delivered), merged)
    both = write_table(both, job_output(spark, folder, "facts_before_and_after_fixes"))
    changes = publish_table(corrections.changed_facts(both), job_output(spark, folder, "fact_changes"))
    new = both.where("new is not null").select(*corrections.FACT_KEY, "day_of_week", "is_weekend", "new.*")
    publish_table(facts.project_facts(facts.index_categories(new)), job_output(spark, folder, "hourly_facts"))
    return changes


def cleaning_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left and removed after each cleaning stage."""
    return quality.cleaning_stage_counts(rides(spark, folder), STUDY_START, STUDY_END)


def ride_null_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts and shares of the key ride columns before and after cleaning."""
    raw = rides(spark, folder)
    return quality.ride_null_report(raw, cleaning.clean_rides(raw))


def rider_type_mode(spark: SparkSession, folder: str) -> DataFrame:
    """The rider type imputed for missing values, with its count."""
    return quality.rider_type_mode(rides(spark, folder))


def timestamp_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Unparseable start and end times after filtering and deduplication."""
    return quality.timestamp_parse_failures(rides(spark, folder))


def duplicate_ride_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ride ids delivered more than once."""
    return quality.duplicate_ride_report(rides(spark, folder))


def late_ride_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rides outside the month it covers."""
    return quality.late_ride_report(rides(spark, folder))


def station_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Station names spelled in several ways."""
    return quality.station_name_variants(rides(spark, folder))


def _period_rides(spark: SparkSession, folder: str) -> DataFrame:
    return facts.add_year_month(facts.filter_period(cleaning.clean_rides(rides(spark, folder)), STUDY_START, STUDY_END))


def stratified_ride_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 30% per-month sample of clean in-period rides."""
    return sampling.stratified_sample(_period_rides(spark, folder), "year_month", SAMPLE_FRACTION, SAMPLE_SEED)


def native_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """30% per-month sample drawn by Spark's own seeded sampler."""
    return sampling.stratified_sample(
        _period_rides(spark, folder), "year_month", SAMPLE_FRACTION, SAMPLE_SEED, method="native"
    )


def ride_month_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """In-period clean rides per month, before and after the 30% sample."""
    period = _period_rides(spark, folder)
    kept = sampling.hash_sampled(SAMPLE_SEED, "ride_id", SAMPLE_FRACTION)
    return period.groupBy("year_month", "year", "month").agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(kept).alias("sampled_rides")
    )


def _build(raw: DataFrame, out: Callable[[str], str], fraction, name: str) -> DataFrame:
    """Clean, reduce, materialise the reduction, index and publish facts;
    ``out`` gives the path of an output.

    The raw rides are deduplicated once and that table is written; the
    stage counts and the cleaned rides are both drawn from it, so the
    delivered rows are scanned and shuffled by ride_id a single time.
    """
    unique = write_table(
        cleaning.deduplicated_rides(raw, count_as="_copies"), out(f"{name}_unique")
    )
    total_input = raw.select(F.count(F.lit(1))).scalar()
    clean = cleaning.clean_deduplicated(unique)
    if fraction is not None:
        period = facts.add_year_month(facts.filter_period(clean, STUDY_START, STUDY_END))
        kept = sampling.hash_sampled(SAMPLE_SEED, "ride_id", fraction)
        report(
            f"{name}_month_distribution",
            period.groupBy("year_month").agg(F.count(F.lit(1)).alias("rides"), F.count_if(kept).alias("sampled")),
        )
    reduced = facts.hourly_reduction(clean, STUDY_START, STUDY_END, fraction, SAMPLE_SEED)
    reduced = write_table(reduced, out(f"{name}_reduced"))
    published = publish_table(facts.project_facts(facts.index_categories(reduced)), out(name))
    report(
        f"{name}_stage_counts",
        quality.stage_counts_after_dedup(unique, total_input, STUDY_START, STUDY_END, facts=published),
    )
    return published


def build_hourly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Whole preparation without sampling, publishing the fact table."""
    return _build(rides(spark, folder), partial(job_output, spark, folder), None, "hourly_facts")


def build_sampled_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The preparation on a 30% per-month sample of clean rides, seed 42."""
    return _build(rides(spark, folder), partial(job_output, spark, folder), SAMPLE_FRACTION, "sampled_facts")


def prepare_facts_from_csv(spark: SparkSession, files, out: str) -> DataFrame:
    """From delivered CSV files to one published CSV file of hourly facts.

    ``files`` is a path, a glob or a list. The folder ``out`` receives the
    integrated and the cleaned rides, the facts and ``transformedData.csv``,
    which a rerun replaces. Returns that file's rows, read back. Fails if
    batches and integrated table differ in rows or the file was not produced.
    """
    def place(name: str) -> str:
        return posixpath.join(out, name)

    report("integrated_files", integrate_ride_files(spark, files, place("integrated_rides")))
    delivered = spark.read.parquet(place("integrated_rides"))
    facts_table = _build(delivered, place, None, "hourly_facts")
    publish_table(cleaning.clean_deduplicated(read_latest(spark, place("hourly_facts_unique"))), place("clean_rides"))
    write_csv(facts_table, place(FACT_FILE), single_file=True, replace=True)
    return read_csv(spark, place(FACT_FILE), facts_table.schema, mode="FAILFAST").drop("_file")


__all__ = [
    "DELIVERY_COLUMNS",
    "build_hourly_facts",
    "build_sampled_facts",
    "clean_rides",
    "clean_rides_strict",
    "cleaning_stage_counts",
    "duplicate_ride_report",
    "integrate_ride_batches",
    "integrate_ride_files",
    "late_ride_report",
    "native_stratified_sample",
    "prepare_facts_from_csv",
    "quarantine_bad_rides",
    "republish_corrected_facts",
    "ride_month_distribution",
    "ride_null_report",
    "rider_type_mode",
    "station_name_variants",
    "stratified_ride_sample",
    "timestamp_parse_failures",
    "upsert_ride_fixes",
]
