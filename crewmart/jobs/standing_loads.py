"""Auto-ingest jobs that stream files from the stage and load each new file once.

Each CSV file is loaded atomically. The first run initializes the warehouse from the source raw
tables and load history; later runs against the same warehouse are incremental.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewmart.functions.dates import moment
from crewmart.jobs import Dir
from crewmart.jobs.deliveries import load_history_audit
from crewmart.plans import metadata
from crewmart.schemas import ALERT, ATTENDANCE, CDC_ENTITIES, EMPLOYEE, REVIEW, Entity
from crewmart.sources.loads import (
    AUTO_INGEST_CSV_LOADS,
    AUTO_INGEST_DOCUMENT_LOAD,
    AUTO_INGEST_LOADS,
    LoadSpec,
)
from crewmart.sources.stage import open_stage
from crewmart.sources.tables import SourceTables
from crewmart.streaming.files import ingest_staged_files
from crewmart.streaming.runner import SINGLE_BATCH
from crewmart.warehouse.growth import compare_row_counts
from crewmart.warehouse.layout import LOAD_HISTORY, RAW, STANDARD_REPORTS, STAR_TABLES
from crewmart.warehouse.loading import load_files
from crewmart.warehouse.setup import prepare_warehouse

FIRST_RUN = datetime.datetime(2025, 4, 8)
SECOND_RUN = datetime.datetime(2025, 4, 15)


def new_files_to_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Ingest new files into the raw tables and update the star schema and materialized reports.

    Returns the row count of each table that can grow, before and after the run.
    """
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(
        source, warehouse_dir, [LOAD_HISTORY, *STAR_TABLES, *STANDARD_REPORTS]
    )
    initial_snapshot = warehouse.snapshot()
    # The star schema depends on file path order, which is only guaranteed within a single batch.
    ingest_staged_files(
        warehouse, open_stage(spark, data_dir, stage_dir), pace=SINGLE_BATCH
    )
    return compare_row_counts(initial_snapshot, warehouse.snapshot())


def stream_employee_files(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Append new CSV files with ``employee`` in their path and return the loaded records."""
    return _stream_csv_files(spark, data_dir, warehouse_dir, stage_dir, EMPLOYEE)


def stream_attendance_files(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Append new CSV files with ``attendance`` in their path and return the loaded records."""
    return _stream_csv_files(spark, data_dir, warehouse_dir, stage_dir, ATTENDANCE)


def stream_review_files(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Append new CSV files with ``performance`` in their path and return the loaded records."""
    return _stream_csv_files(spark, data_dir, warehouse_dir, stage_dir, REVIEW)


def stream_alert_files(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Append new CSV files with ``attrition`` in their path and return the loaded records."""
    return _stream_csv_files(spark, data_dir, warehouse_dir, stage_dir, ALERT)


def stream_metadata_files(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Update each employee's metadata document from new JSON files.

    Returns every employee row with its document and the document's lineage.
    """
    employee = _run_streaming_load(
        spark, data_dir, warehouse_dir, stage_dir, EMPLOYEE, AUTO_INGEST_DOCUMENT_LOAD
    )
    return metadata.document_lineage(employee)


def recorded_load_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir = None,
    stage_dir: Dir = None,
    first_run: datetime.datetime = FIRST_RUN,
    second_run: datetime.datetime = SECOND_RUN,
) -> DataFrame:
    """Run all auto-ingest loads twice and audit load history as of an hour after ``second_run``.

    The first run loads files staged before ``first_run`` and the second loads the rest. To audit a
    warehouse without loading anything, use ``load_history_audit``.
    """
    source = SourceTables(spark, data_dir)
    stage = open_stage(spark, data_dir, stage_dir)
    raw_tables = [RAW[entity] for entity in CDC_ENTITIES if source.has(entity.name)]
    warehouse = prepare_warehouse(source, warehouse_dir, [LOAD_HISTORY, *raw_tables])
    files = stage.files()
    first_run_files = files.filter(F.col("staged_at") < moment(first_run))
    for run_time, staged_files in [(first_run, first_run_files), (second_run, files)]:
        with warehouse.update() as txn:
            load_files(txn, stage, staged_files, AUTO_INGEST_LOADS, now=run_time)
    return load_history_audit(
        spark, warehouse.root, now=second_run + datetime.timedelta(hours=1)
    )


def _stream_csv_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir,
    stage_dir: Dir,
    entity: Entity,
) -> DataFrame:
    raw_df = _run_streaming_load(
        spark, data_dir, warehouse_dir, stage_dir, entity, AUTO_INGEST_CSV_LOADS[entity]
    )
    ingested_df = raw_df.filter(F.col("file_path").isNotNull())
    return ingested_df.select("file_path", *(field.name for field in entity.fields))


def _run_streaming_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir,
    stage_dir: Dir,
    entity: Entity,
    load_spec: LoadSpec,
) -> DataFrame:
    """Run one auto-ingest load and return its target raw table with lineage columns."""
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(source, warehouse_dir, [LOAD_HISTORY, RAW[entity]])
    ingest_staged_files(warehouse, open_stage(spark, data_dir, stage_dir), [load_spec])
    return warehouse.read(RAW[entity], tracking=True)
