"""File ingestion reports: staged files, pending files and per-file load results."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewmart.functions.dates import interval, moment
from crewmart.functions.fields import text_column
from crewmart.operators.frames import prepend_literal_columns, create_literal_df
from crewmart.operators.joins import join_summary
from crewmart.schemas import Entity, Field
from crewmart.sources.loads import LoadSpec
from crewmart.sources.records import csv_field_count, parse_csv_fields, is_bad
from crewmart.sources.stage import Stage
from crewmart.storage.scratch import materialize


def get_matching_targets(loads: Sequence[LoadSpec]) -> Column:
    """Return the target tables of the loads whose rules match a file, in alphabetical order."""
    sorted_loads = sorted(loads, key=lambda load: load.target)
    target_exprs = [F.when(load.rule.matches(), load.target) for load in sorted_loads]
    return F.array_compact(F.array(*target_exprs))


def list_staged_files(files: DataFrame, loads: Sequence[LoadSpec]) -> DataFrame:
    """List each file with its size, checksum, number of identical files and matching targets."""
    # Compare files by SHA-256 digest, so their contents are read once and never shuffled.
    listing = materialize(
        files.select(
            "file_path",
            "staged_at",
            "size_bytes",
            F.md5("file_text").alias("content_md5"),
            F.sha2("file_text", 256).alias("digest"),
        ),
        "listing",
    )
    digest_counts = listing.groupBy("digest").agg(F.count("*").alias("copies"))
    matching_targets = F.nullif(
        F.array_join(get_matching_targets(loads), ","), F.lit("")
    )
    listing = join_summary(listing, digest_counts, ["digest"]).drop("digest")
    return listing.withColumn("claimed_by", matching_targets)


def find_pending_files(
    files: DataFrame, history: DataFrame, loads: Sequence[LoadSpec]
) -> DataFrame:
    """Find each target's files that are not yet loaded or were restaged after their last load."""
    last_loaded_at = F.col("last_loaded_at")
    state = F.when(last_loaded_at.isNull(), "NEW").when(
        F.col("staged_at") > last_loaded_at, "REWRITTEN"
    )
    return (
        _match_files_to_loads(files, loads)
        .join(_get_last_load_times(history), ["target_table", "file_path"], "left")
        .select(
            "target_table",
            "file_path",
            state.alias("file_state"),
            "staged_at",
            last_loaded_at,
        )
        .filter(F.col("file_state").isNotNull())
    )


def summarize_backlog(
    files: DataFrame, history: DataFrame, loads: Sequence[LoadSpec]
) -> DataFrame:
    """Return one row per load with its pending files and bytes, loaded files and last load time."""
    last_load_times = _get_last_load_times(history)
    pending_stats = (
        _match_files_to_loads(files, loads)
        .join(last_load_times, ["target_table", "file_path"], "left_anti")
        .groupBy("target_table")
        .agg(
            F.count("*").alias("pending_files"),
            F.sum("size_bytes").alias("pending_bytes"),
            F.min("staged_at").alias("oldest_pending_at"),
        )
    )
    loaded_stats = last_load_times.groupBy("target_table").agg(
        F.count("*").alias("loaded_files"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    targets = [(load.target,) for load in loads]
    return (
        create_literal_df(files.sparkSession, {"target_table": "string"}, targets)
        .join(pending_stats, "target_table", "left")
        .join(loaded_stats, "target_table", "left")
        .fillna(0, ["pending_files", "pending_bytes", "loaded_files"])
    )


def count_records_per_file(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return record count, error count and first error position per file, including empty files."""
    if "is_element" in records.columns:
        records = records.filter(~F.col("is_element"))
    flagged_records = records.select("file_path", "position", is_bad().alias("is_bad"))
    return (
        flagged_records.unionByName(files.select("file_path"), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.count("is_bad").alias("rows_parsed"),
            F.count_if("is_bad").alias("error_count"),
            F.min(F.when(F.col("is_bad"), F.col("position"))).alias("first_error_line"),
        )
    )


def with_load_result(counts: DataFrame, skips_file: Column) -> DataFrame:
    """Add ``rows_loaded`` and ``load_status`` to the output of ``count_records_per_file``."""
    status = (
        F.when(F.col("error_count") == 0, "LOADED")
        .when(F.col("rows_loaded") == 0, "LOAD_FAILED")
        .when(F.col("rows_loaded") > 0, "PARTIALLY_LOADED")
    )
    load_counts = counts.withColumn("rows_loaded", _rows_loaded(skips_file))
    return load_counts.withColumn("load_status", status)


def dry_run_load(stage: Stage, load: LoadSpec) -> DataFrame:
    """Count the rows ``load`` would ingest per file in the continue and skip-file error modes."""
    files = stage.files().filter(load.rule.matches())
    counts = prepend_literal_columns(
        count_records_per_file(files, load.read(stage, files)), target_table=load.target
    )
    return counts.withColumns(
        {
            "loaded_on_continue": _rows_loaded(skips_file=F.lit(False)),
            "loaded_on_skip_file": _rows_loaded(skips_file=F.lit(True)),
        }
    )


def get_rejected_records(stage: Stage, load: LoadSpec) -> DataFrame:
    """Return each record ``load`` rejects, with its location, first invalid column and reason."""
    records = load.read(stage, stage.files().filter(load.rule.matches()))
    return records.filter(is_bad()).select(
        F.lit(load.target).alias("target_table"),
        "file_path",
        F.col("position").alias("line_number"),
        "bad_column",
        "reason",
        F.col("record_text").alias("line_text"),
    )


def audit_recent_loads(
    stage: Stage,
    history: DataFrame,
    load: LoadSpec,
    period: datetime.timedelta,
    now: datetime.datetime | None = None,
) -> DataFrame:
    """Audit one target's loads in the ``period`` up to ``now`` by rereading the staged files.

    ``now`` is in UTC and defaults to the latest load time across all targets.
    """
    end_time = moment(now) if now else history.agg(F.max("loaded_at")).scalar()
    recent_loads = materialize(
        history.filter(F.col("target_table") == load.target)
        .withColumn("now", end_time)
        .filter(
            F.col("loaded_at").between(F.col("now") - interval(period), F.col("now"))
        )
        .select("file_path", "loaded_at", "loader_name")
        .distinct(),
        "loads",
    )
    files = stage.files().join(recent_loads, "file_path", "left_semi")
    loads_with_counts = join_summary(
        recent_loads,
        count_records_per_file(files, load.read(stage, files)),
        ["file_path"],
        "left",
    )
    return with_load_result(
        loads_with_counts, skips_file=F.col("loader_name").isNotNull()
    ).select(
        *recent_loads.columns,
        "rows_parsed",
        "rows_loaded",
        "error_count",
        F.coalesce("load_status", F.lit("NOT_STAGED")).alias("load_status"),
    )


def get_recorded_loads(
    history: DataFrame,
    targets: Sequence[str],
    period: datetime.timedelta,
    now: datetime.datetime,
) -> DataFrame:
    """Return the load history of ``targets`` for the ``period`` up to ``now``, bounds inclusive.

    Rows imported from a delivered load history have no counts and are excluded.
    """
    in_period = F.col("loaded_at").between(moment(now - period), moment(now))
    is_recorded = F.col("load_status").isNotNull() & F.col("target_table").isin(
        *targets
    )
    return history.filter(is_recorded & in_period).select(
        "target_table",
        "file_path",
        "loaded_at",
        "loader_name",
        "rows_parsed",
        "rows_loaded",
        "error_count",
        "load_status",
    )


def profile_columns(lines: DataFrame, entity: Entity) -> DataFrame:
    """Count the CSV records in which each field is missing, a null token, invalid or valid."""

    def profile_field(index: int, field: Field) -> Column:
        text_col = text_column(field)
        return F.expr(f"""struct(
            '{field.name}' AS field_name,
            count_if({text_col} IS NULL AND field_count <= {index}) AS absent_count,
            count_if({text_col} IS NULL AND field_count > {index}) AS null_token_count,
            count({text_col}) - count({field.name}) AS invalid_count,
            count({field.name}) AS valid_count,
            bigint(max(length({text_col}))) AS max_length
        )""")

    profiles = [
        profile_field(index, field) for index, field in enumerate(entity.fields)
    ]
    summary = (
        parse_csv_fields(lines, entity)
        .withColumn("field_count", csv_field_count())
        .agg(F.array(*profiles).alias("profiles"))
    )
    return prepend_literal_columns(
        summary.select(F.inline("profiles")), target_table=entity.label
    )


def _match_files_to_loads(files: DataFrame, loads: Sequence[LoadSpec]) -> DataFrame:
    target = F.explode(get_matching_targets(loads)).alias("target_table")
    return files.select(target, "file_path", "staged_at", "size_bytes")


def _get_last_load_times(history: DataFrame) -> DataFrame:
    return history.groupBy("target_table", "file_path").agg(
        F.max("loaded_at").alias("last_loaded_at")
    )


def _rows_loaded(skips_file: Column) -> Column:
    valid_count = F.col("rows_parsed") - F.col("error_count")
    return F.when(skips_file & (F.col("error_count") > 0), 0).otherwise(valid_count)
