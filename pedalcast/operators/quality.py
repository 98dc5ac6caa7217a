"""Data-quality reports on delivered rides and on the fact table.

Every report is one or two aggregates over the input: counts come from
``count_if`` inside a single ``agg`` and are unpivoted afterwards, so a
report costs one scan however many columns or stages it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.unicode import fold_names
from pedalcast.functions import (
    jvm_trim,
    least_row_key,
    parse_ride_time,
    strip_blank,
)
from pedalcast.operators.cleaning import (
    _stage_rows,
    add_duration,
    column_mode,
    deduplicated_rides,
    drop_missing,
    duration_minutes,
    duration_ok,
    lower_rider_type,
    normalize_blanks,
    parse_times,
)
from pedalcast.schemas import (
    FACT_COLUMNS,
    NULL_REPORT_COLUMNS,
    REQUIRED_RIDE_COLUMNS,
    RIDE_COLUMNS,
)
from pedalcast.workspace import cut_lineage

STUDY_START = "2025-10-01T00:00:00Z"
STUDY_END = "2026-01-01T00:00:00Z"

CLEANING_STAGES = ["input", "required_columns", "deduplication", "parsing", "duration", "period"]


def instant(text: str):
    """A timestamp literal from zoned ISO text, independent of the session zone."""
    return F.lit(text).cast("timestamp")


def in_period(column: str = "started_at", start: str = STUDY_START, end: str = STUDY_END):
    """start <= column < end."""
    return (F.col(column) >= instant(start)) & (F.col(column) < instant(end))


def null_report(df: DataFrame, columns=NULL_REPORT_COLUMNS, stage: str = "after", blank_is_null: bool = False) -> DataFrame:
    """Null counts and shares of ``columns``, one row per column.

    Output ``(stage, column_name, null_count, null_pct, total_rows)``;
    ``null_pct`` is 100 * nulls / rows, 0.0 on an empty input. With
    ``blank_is_null`` text that is empty after trimming spaces and tabs also
    counts as null. Columns absent from ``df`` are skipped.
    """
    present = [c for c in columns if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in present:
        probe = strip_blank(c) if blank_is_null else F.col(c)
        aggs.append(F.count_if(probe.isNull()).alias(c))
    totals = df.agg(*aggs)
    entries = [
        F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
        for c in present
    ]
    return totals.select("_total", F.inline(F.array(*entries))).select(
        "stage",
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        F.coalesce(F.try_divide(F.col("null_count") * F.lit(100.0), F.col("_total")), F.lit(0.0)).alias("null_pct"),
        F.col("_total").cast("long").alias("total_rows"),
    )


def ride_null_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Null report of the seven key ride columns before and after cleaning."""
    before = null_report(raw, NULL_REPORT_COLUMNS, "before", blank_is_null=True)
    after = null_report(clean, NULL_REPORT_COLUMNS, "after")
    return before.unionByName(after)


def rider_type_mode(raw: DataFrame) -> DataFrame:
    """The rider type the main cleaner imputes: mode after steps 1-3."""
    staged = lower_rider_type(drop_missing(normalize_blanks(raw.select(*RIDE_COLUMNS))))
    return column_mode(staged, "member_casual")


def cleaning_stage_counts(raw: DataFrame, start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """Rows left and removed after each stage, raw rides to in-period rides.

    One pass: rows surviving step 2 are grouped per ride_id keeping their
    count, then one aggregate counts every later stage.
    """
    total_input = raw.select(F.count(F.lit(1))).scalar()
    return stage_counts_after_dedup(deduplicated_rides(raw, count_as="_copies"), total_input, start, end)


def stage_counts_after_dedup(
    unique: DataFrame, total_input, start: str = STUDY_START, end: str = STUDY_END, facts: DataFrame | None = None
) -> DataFrame:
    """``cleaning_stage_counts`` from rides already deduplicated with their
    number of copies in ``_copies``, and the raw row count (a number or a
    scalar column). With ``facts``, the rows of that table are the last stage.

    Lets a job deduplicate once, keep that table, and draw both the stage
    counts and the cleaned rides from it.
    """
    checked = add_duration(parse_times(unique))
    parsed = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    kept = parsed & duration_ok()
    totals = checked.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("required_columns"),
        F.count(F.lit(1)).alias("deduplication"),
        F.count_if(parsed).alias("parsing"),
        F.count_if(kept).alias("duration"),
        F.count_if(kept & in_period("started_at", start, end)).alias("period"),
    )
    totals = totals.withColumn("input", F.lit(total_input))
    if facts is None:
        return _stage_rows(totals, CLEANING_STAGES)
    return _stage_rows(totals.withColumn("facts", F.lit(facts.count())), [*CLEANING_STAGES, "facts"])


def timestamp_parse_failures(raw: DataFrame) -> DataFrame:
    """Start and end times that fail to parse after steps 1-5."""
    return parse_failures_after_dedup(deduplicated_rides(raw))


def parse_failures_after_dedup(unique: DataFrame) -> DataFrame:
    """``timestamp_parse_failures`` from rides already deduplicated."""
    return unique.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(parse_ride_time("started_at").isNull()).alias("started_at_nulls_after_parse"),
        F.count_if(parse_ride_time("ended_at").isNull()).alias("ended_at_nulls_after_parse"),
    )


def quarantine_rides(raw: DataFrame) -> DataFrame:
    """Every delivered row the main cleaner removes, with the first reason.

    Reasons: 'missing_required', 'duplicate', 'unparsed_time',
    'bad_duration'. Rows keep their original, untrimmed values. Each raw row
    gets a row id, checkpointed with the row so that every later step sees the
    same ids. The surviving copy of a ride is the least normalised row, ties
    broken by that id, found with a partial aggregate and joined back on
    ride_id (adaptive execution splits a hot ride_id's partition). Incomplete
    rows, with or without an id, need no join.
    """
    keep_cols = RIDE_COLUMNS + ["source_file", "file_modified_at"]
    base = cut_lineage(raw.select(*keep_cols).withColumn("_row", F.monotonically_increasing_id()))
    norm = {f"_n_{c}": strip_blank(c) for c in RIDE_COLUMNS}
    norm["_n_member_casual"] = F.lower(strip_blank("member_casual"))
    staged = base.withColumns(norm)
    complete = F.lit(True)
    for c in REQUIRED_RIDE_COLUMNS:
        complete = complete & F.col(f"_n_{c}").isNotNull()
    staged = staged.withColumn("_complete", complete)

    survivors_in = staged.where("_complete")
    mode = column_mode(survivors_in, "_n_member_casual").select("mode_value")
    survivors_in = survivors_in.withColumn(
        "_n_member_casual", F.coalesce(F.col("_n_member_casual"), mode.scalar())
    )
    ordered = [f"_n_{c}" for c in RIDE_COLUMNS[1:]]
    survivors = (
        survivors_in.groupBy("_n_ride_id")
        .agg(F.min(least_row_key(ordered, extra=[("_row", F.col("_row"))])).alias("_w"))
        .select(
            F.col("_n_ride_id").alias("_s_ride_id"),
            F.col("_w")["_row"].alias("_keep_row"),
            parse_ride_time(F.col("_w")["_n_started_at"]).alias("_s_start"),
            parse_ride_time(F.col("_w")["_n_ended_at"]).alias("_s_end"),
        )
        .withColumn("_s_duration", duration_minutes("_s_start", "_s_end"))
    )
    joined = staged.where("_complete").join(survivors, F.col("_n_ride_id") == F.col("_s_ride_id"))
    reason = (
        F.when(F.col("_row") != F.col("_keep_row"), F.lit("duplicate"))
        .when(F.col("_s_start").isNull() | F.col("_s_end").isNull(), F.lit("unparsed_time"))
        .when(~duration_ok("_s_duration"), F.lit("bad_duration"))
    )
    judged = joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*keep_cols, "reason")
    incomplete = staged.where("not _complete").select(*keep_cols, F.lit("missing_required").alias("reason"))
    return judged.unionByName(incomplete)


def duplicate_ride_report(raw: DataFrame) -> DataFrame:
    """Ride ids delivered more than once: copies, files and distinct versions.

    Values are compared exactly as delivered; a version is a distinct
    combination of the thirteen ride columns with nulls equal. Ids are counted
    first, so that only rows of repeated ones are compared.
    """
    repeated = raw.where(F.col("ride_id").isNotNull()).groupBy("ride_id").count().where("count >= 2").select("ride_id")
    return (
        raw.join(repeated, "ride_id")
        .groupBy("ride_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct(F.struct(*RIDE_COLUMNS)).alias("versions"),
        )
    )


def late_ride_report(raw: DataFrame) -> DataFrame:
    """Per delivered file: rides starting before, after or outside its month.

    The covered month is the six digits after 'tripdata_' in the file name.
    """
    ym = F.nullif(F.regexp_extract("source_file", r"tripdata_(\d{6})", 1), F.lit(""))
    first_day = F.make_date(F.substring(ym, 1, 4).cast("int"), F.substring(ym, 5, 2).cast("int"), F.lit(1))
    month_start = F.timestamp_seconds(F.unix_date(first_day).cast("long") * 86400)
    next_start = F.timestamp_seconds(F.unix_date(F.add_months(first_day, 1)).cast("long") * 86400)
    start = parse_ride_time(strip_blank("started_at"))
    rows = raw.select("source_file", start.alias("_start"), month_start.alias("_lo"), next_start.alias("_hi"))
    return (
        rows.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_start") < F.col("_lo")).alias("late_rows"),
            F.count_if(F.col("_start") >= F.col("_hi")).alias("ahead_rows"),
            F.count_if(F.col("_start").isNull()).alias("unparsed_rows"),
        )
        .withColumn("rows_in_month", F.col("rows") - F.col("late_rows") - F.col("ahead_rows") - F.col("unparsed_rows"))
    )


def station_name_variants(raw: DataFrame) -> DataFrame:
    """Station names spelled in several ways differing only by case, white
    space or Unicode form.

    Spark has no Unicode normaliser, so folding runs in an Arrow-batched
    pandas UDF, but only over distinct raw spellings: the name occurrences are
    first counted per spelling with a partial aggregate in the JVM.
    """
    names = raw.select(F.explode(F.array("start_station_name", "end_station_name")).alias("name")).where(
        F.col("name").isNotNull()
    )
    spellings = names.groupBy("name").agg(F.count(F.lit(1)).alias("occurrences"))
    folded = spellings.withColumn("normalized_name", fold_names("name")).where(F.col("normalized_name") != "")
    return (
        folded.groupBy("normalized_name")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("occurrences").alias("occurrences"))
        .where(F.col("spellings") >= 2)
    )


def coerce_facts(facts: DataFrame) -> DataFrame:
    """Fact rows as fully non-null records for record-style analyses.

    Text is trimmed of characters up to U+0020 and null becomes ''; integer
    nulls become 0; a null or NaN duration becomes 0.0; date is kept as is.
    """
    exprs = []
    for field in facts.select(*FACT_COLUMNS).schema.fields:
        c, t = field.name, field.dataType.typeName()
        if c == "date":
            exprs.append(F.col(c))
        elif t == "string":
            exprs.append(F.coalesce(jvm_trim(c), F.lit("")).alias(c))
        elif t == "double":
            exprs.append(F.nanvl(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)).alias(c))
        else:
            exprs.append(F.coalesce(F.col(c), F.lit(0).cast(field.dataType)).alias(c))
    return facts.select(*exprs)


def fact_row_rules() -> dict:
    """Per-row rules of the published fact table; each is true when the row fails."""
    return {
        "hour_range": ~F.coalesce(F.col("hour").between(0, 23), F.lit(False)),
        "day_of_week_matches_date": ~F.coalesce(F.col("day_of_week") == F.dayofweek("date"), F.lit(False)),
        "weekend_flag": ~F.coalesce(
            F.col("is_weekend") == F.when(F.col("day_of_week").isin(1, 7), 1).otherwise(0), F.lit(False)
        ),
        "negative_trips": F.coalesce((F.col("classic_trips") < 0) | (F.col("electric_trips") < 0), F.lit(False)),
        "duration_range": ~F.coalesce((F.col("avg_duration_min") > 0) & (F.col("avg_duration_min") < 1440), F.lit(False)),
        "rider_type_value": ~F.coalesce(F.col("member_casual").isin("member", "casual"), F.lit(False)),
        "empty_start_name": F.coalesce(jvm_trim("start_station_name") == "", F.lit(True)),
    }


FACT_ROW_RULE_NAMES = [
    "hour_range",
    "day_of_week_matches_date",
    "weekend_flag",
    "negative_trips",
    "duration_range",
    "rider_type_value",
    "empty_start_name",
]
FACT_RULES = FACT_ROW_RULE_NAMES + ["repeated_rows", "start_code_conflicts", "end_code_conflicts"]


def _code_conflicts(facts: DataFrame, name: str, code: str):
    """Names with more than one code plus codes with more than one name."""
    by_name = facts.groupBy(name).agg(F.count_distinct(code).alias("_n")).where("_n > 1")
    by_code = (
        facts.groupBy(code)
        .agg((F.count_distinct(name) + F.max(F.col(name).isNull().cast("int"))).alias("_n"))
        .where("_n > 1")
    )
    return by_name.select(F.count(F.lit(1))).scalar() + by_code.select(F.count(F.lit(1))).scalar()


def validate_hour_facts(facts: DataFrame) -> DataFrame:
    """Violations per published rule of the fact table, all ten rules listed."""
    row_counts = facts.agg(
        *[F.count_if(failed).alias(rule) for rule, failed in fact_row_rules().items()],
        F.count(F.lit(1)).alias("_rows"),
    )
    distinct_rows = facts.select(*FACT_COLUMNS).distinct().select(F.count(F.lit(1))).scalar()
    row_counts = row_counts.withColumns(
        {
            "repeated_rows": F.col("_rows") - distinct_rows,
            "start_code_conflicts": _code_conflicts(facts, "start_station_name", "start_station_name_idx"),
            "end_code_conflicts": _code_conflicts(facts, "end_station_name", "end_station_name_idx"),
        }
    )
    entries = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in FACT_RULES]
    return row_counts.select(F.inline(F.array(*entries)))


def failing_fact_rows(facts: DataFrame) -> DataFrame:
    """Fact rows failing any per-row rule, with the names of the rules failed."""
    failed = F.filter(
        F.array(*[F.when(expr, F.lit(rule)) for rule, expr in fact_row_rules().items()]), lambda x: x.isNotNull()
    )
    return facts.withColumn("failed_rules", failed).where(F.size("failed_rules") > 0)


def restore_trip_types(df: DataFrame) -> DataFrame:
    """Type a text copy of clean rides: parse times, duration to double,
    rider type trimmed and lower-cased, station names trimmed."""
    return df.withColumns(
        {
            "started_at": parse_ride_time(strip_blank("started_at")),
            "ended_at": parse_ride_time(strip_blank("ended_at")),
            "trip_duration_min": F.col("trip_duration_min").try_cast("double"),
            "start_station_name": F.trim("start_station_name"),
            "end_station_name": F.trim("end_station_name"),
            "member_casual": F.lower(F.trim("member_casual")),
        }
    )


def restore_reduced_types(df: DataFrame) -> DataFrame:
    """Type a text copy of the hourly reduction: hour bucket, two counts
    (read through double so '3.0' is accepted), mean duration, trimmed names."""
    return df.withColumns(
        {
            "hour_bucket": parse_ride_time(strip_blank("hour_bucket")),
            "classic_trips": F.col("classic_trips").try_cast("double").try_cast("long"),
            "electric_trips": F.col("electric_trips").try_cast("double").try_cast("long"),
            "avg_duration_min": F.col("avg_duration_min").try_cast("double"),
            "start_station_name": F.trim("start_station_name"),
            "end_station_name": F.trim("end_station_name"),
            "member_casual": F.lower(F.trim("member_casual")),
        }
    )
