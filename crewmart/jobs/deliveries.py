"""Jobs that inspect staged files and the load history without ingesting any data."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crewmart.jobs import Dir
from crewmart.operators.frames import union_all
from crewmart.plans import deliveries
from crewmart.sources.loads import (
    BULK_CSV_LOADS,
    BULK_LOADS,
    AUTO_INGEST_CSV_LOADS,
    AUTO_INGEST_LOADS,
)
from crewmart.sources.stage import open_stage
from crewmart.sources.tables import SourceTables
from crewmart.warehouse.catalog import open_warehouse
from crewmart.warehouse.layout import LOAD_HISTORY, QUARANTINED_LINES


def stage_listing(
    spark: SparkSession, data_dir: str, stage_dir: Dir = None
) -> DataFrame:
    """List staged files, flagging duplicates and files that match no load or multiple loads."""
    stage = open_stage(spark, data_dir, stage_dir)
    return deliveries.list_staged_files(
        stage.texts(stage.files(), spread=False), AUTO_INGEST_LOADS
    )


def unloaded_files(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Find files pending auto-ingest, and modified files that auto-ingest would miss."""
    files = open_stage(spark, data_dir, stage_dir).files()
    history = _read_load_history(spark, data_dir, warehouse_dir)
    return deliveries.find_pending_files(files, history, AUTO_INGEST_LOADS)


def ingest_backlog(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Summarize pending files, loaded files and the last run time for each auto-ingest load."""
    files = open_stage(spark, data_dir, stage_dir).files()
    return deliveries.summarize_backlog(
        files, _read_load_history(spark, data_dir, warehouse_dir), AUTO_INGEST_LOADS
    )


def load_audit_last_hour(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir = None,
    stage_dir: Dir = None,
    target_table: str = "EMPLOYEE",
    now: datetime.datetime | None = None,
) -> DataFrame:
    """Audit each file load into ``target_table`` during the hour ending at ``now``.

    ``now`` is in UTC and defaults to the latest load time across all tables.
    """
    load = {load.target: load for load in BULK_LOADS}[target_table]
    stage = open_stage(spark, data_dir, stage_dir)
    history = _read_load_history(spark, data_dir, warehouse_dir)
    return deliveries.audit_recent_loads(
        stage, history, load, datetime.timedelta(hours=1), now
    )


def load_history_audit(
    spark: SparkSession,
    data_dir: str,
    target_tables: Sequence[str] = tuple(load.target for load in AUTO_INGEST_LOADS),
    now: datetime.datetime | None = None,
    look_back_minutes: int = 60,
) -> DataFrame:
    """Return recent load history for the warehouse at ``data_dir``, including skipped files.

    Only the stored history is read, so the files need not still be staged. ``now`` is in UTC and
    defaults to the current time.
    """
    history = open_warehouse(spark, data_dir).read(LOAD_HISTORY)
    lookback = datetime.timedelta(minutes=look_back_minutes)
    now = now or datetime.datetime.now(datetime.timezone.utc)
    return deliveries.get_recorded_loads(history, target_tables, lookback, now)


def file_load_outcomes(
    spark: SparkSession, data_dir: str, stage_dir: Dir = None
) -> DataFrame:
    """Dry-run the CSV loads to compare skipping invalid records with skipping entire files."""
    stage = open_stage(spark, data_dir, stage_dir)
    return union_all(
        deliveries.dry_run_load(stage, load) for load in AUTO_INGEST_CSV_LOADS.values()
    )


def load_reject_report(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Quarantine and list every staged line that the bulk loads reject, so it can be repaired."""
    stage = open_stage(spark, data_dir, stage_dir)
    rejected_df = union_all(
        deliveries.get_rejected_records(stage, load) for load in BULK_CSV_LOADS.values()
    )
    with open_warehouse(spark, warehouse_dir).update() as txn:
        return txn.replace(QUARANTINED_LINES, rejected_df)


def csv_column_profile(
    spark: SparkSession, data_dir: str, stage_dir: Dir = None
) -> DataFrame:
    """Profile each column of the bulk CSV files: missing fields, null tokens and invalid values."""
    stage = open_stage(spark, data_dir, stage_dir)
    return union_all(
        deliveries.profile_columns(
            stage.lines(stage.files().filter(load.rule.matches())), entity
        )
        for entity, load in BULK_CSV_LOADS.items()
    )


def _read_load_history(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir
) -> DataFrame:
    """Read the load history from ``warehouse_dir`` if given, otherwise from the source tables."""
    if warehouse_dir:
        return open_warehouse(spark, warehouse_dir).read(LOAD_HISTORY)
    return SourceTables(spark, data_dir).load_history()
