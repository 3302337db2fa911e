"""Bulk loads of staged files.

Invalid records are quarantined and the rest of the file is loaded. Every file is recorded in the
load history, so rerunning against the same warehouse loads only new files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crewmart.jobs import Dir
from crewmart.plans import metadata
from crewmart.schemas import ALERT, ATTENDANCE, DEPARTMENT, EMPLOYEE, REVIEW, Entity
from crewmart.sources.loads import (
    BULK_CSV_LOADS,
    BULK_DOCUMENT_LOAD,
    BULK_LOADS,
    REVIEW_EXPORT_LOAD,
    LoadSpec,
    parse_load_request,
)
from crewmart.sources.stage import open_stage
from crewmart.sources.tables import SourceTables
from crewmart.storage.rewrite import import_external_files
from crewmart.storage.store import Snapshot
from crewmart.warehouse.catalog import open_warehouse
from crewmart.warehouse.layout import LANDED_REVIEWS, RAW, UNPACKED_DOCUMENTS
from crewmart.warehouse.loading import (
    attach_documents,
    load_files,
    summarize_loads,
    read_recorded_history,
    get_load_request_results,
)
from crewmart.warehouse.setup import prepare_warehouse

# Attendance is loaded with SKIP_FILE, then CONTINUE recovers valid records from the skipped files.
# Reviews use CONTINUE for the standard file name and SKIP_FILE for any other name.
STANDARD_REQUESTS = (
    "ATTENDANCE:SKIP_FILE:.*attendance.*[.]csv",
    "ATTENDANCE:CONTINUE:.*attendance.*[.]csv",
    "PERFORMANCE_REVIEW:CONTINUE:.*performance_review.*[.]csv",
    "PERFORMANCE_REVIEW:SKIP_FILE:.*performance.*[.]csv",
)


def raw_bulk_load(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Load all bulk files into the raw layer and return file and record counts per target."""
    return summarize_loads(
        _load(spark, data_dir, warehouse_dir, stage_dir, BULK_LOADS), BULK_LOADS
    )


def bulk_load_history(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Load the raw layer and return the load history for each file."""
    history = read_recorded_history(
        _load(spark, data_dir, warehouse_dir, stage_dir, BULK_LOADS)
    )
    return history.drop("loaded_at", "loader_name")


def load_by_pattern(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir = None,
    stage_dir: Dir = None,
    requests: Sequence[str] = STANDARD_REQUESTS,
) -> DataFrame:
    """Run load ``requests`` in order and return each request's result for every file it processed.

    Requests have the format TARGET:ON_ERROR:PATTERN. The regex must match the full file path.
    CONTINUE loads a file's valid records; SKIP_FILE skips the file if any record is invalid. Each
    request retries previously skipped files but ignores files that are already loaded.
    """
    load_specs = [
        parse_load_request(request, index) for index, request in enumerate(requests, 1)
    ]
    stage = open_stage(spark, data_dir, stage_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    files = stage.files()
    for load_spec in load_specs:
        with warehouse.update() as txn:
            load_files(txn, stage, files, [load_spec])
    return get_load_request_results(warehouse.snapshot())


def load_department_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Load the CSV files under ``departments.csv`` and return the raw department table."""
    return _load_csv(spark, data_dir, warehouse_dir, stage_dir, DEPARTMENT)


def load_employee_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Load the CSV files under ``employees.csv`` and return the employees, without documents."""
    return _load_csv(spark, data_dir, warehouse_dir, stage_dir, EMPLOYEE)


def load_attendance_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Load the CSV files under ``attendance.csv`` and return the raw attendance table."""
    return _load_csv(spark, data_dir, warehouse_dir, stage_dir, ATTENDANCE)


def load_review_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Load the CSV files under ``performance_review.csv`` and return the raw review table."""
    return _load_csv(spark, data_dir, warehouse_dir, stage_dir, REVIEW)


def load_alert_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Load the CSV files under ``attrition_alert.csv`` and return the raw alert table."""
    return _load_csv(spark, data_dir, warehouse_dir, stage_dir, ALERT)


def load_metadata_json(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Load each employee metadata JSON file as is, then parse its documents into typed rows."""
    snapshot = _load(spark, data_dir, warehouse_dir, stage_dir, [BULK_DOCUMENT_LOAD])
    return metadata.parse_documents(snapshot.read(UNPACKED_DOCUMENTS))


def load_review_json(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Load reviews exported as JSON arrays, applying the same rules as for CSV reviews."""
    snapshot = _load(spark, data_dir, warehouse_dir, stage_dir, [REVIEW_EXPORT_LOAD])
    return snapshot.read(LANDED_REVIEWS).withColumnRenamed("position", "element_index")


def attach_employee_metadata(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None, stage_dir: Dir = None
) -> DataFrame:
    """Attach each employee's latest staged document and write the updated employee table.

    Previously loaded files are included. Returns every employee row with its document and the
    document's lineage.
    """
    stage = open_stage(spark, data_dir, stage_dir)
    warehouse = prepare_warehouse(
        SourceTables(spark, data_dir), warehouse_dir, [RAW[EMPLOYEE]]
    )
    with warehouse.update() as txn:
        attach_documents(txn)
        load_files(txn, stage, stage.files(), [BULK_DOCUMENT_LOAD])
        import_external_files(txn, RAW[EMPLOYEE])
    return metadata.document_lineage(warehouse.read(RAW[EMPLOYEE], tracking=True))


def _load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir,
    stage_dir: Dir,
    load_specs: Sequence[LoadSpec],
) -> Snapshot:
    stage = open_stage(spark, data_dir, stage_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    with warehouse.update() as txn:
        load_files(txn, stage, stage.files(), load_specs)
    return warehouse.snapshot()


def _load_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir,
    stage_dir: Dir,
    entity: Entity,
) -> DataFrame:
    snapshot = _load(
        spark, data_dir, warehouse_dir, stage_dir, [BULK_CSV_LOADS[entity]]
    )
    return snapshot.read(RAW[entity]).select(*(field.name for field in entity.fields))
