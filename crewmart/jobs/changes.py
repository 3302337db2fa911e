"""Jobs that derive change feeds or reconstruct history from them."""

from pyspark.sql import DataFrame, SparkSession

from crewmart.jobs import Dir
from crewmart.operators.changes import (
    apply_changes,
    compute_net_changes,
    diff_snapshots,
)
from crewmart.plans import history, staffing
from crewmart.schemas import ALERT, ATTENDANCE, EMPLOYEE, REVIEW, Entity
from crewmart.sources.tables import SourceTables
from crewmart.warehouse.catalog import open_warehouse
from crewmart.warehouse.layout import EMPLOYEE_VERSIONS


def employee_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed by diffing the employee table against a later full snapshot."""
    source = SourceTables(spark, data_dir)
    return diff_snapshots(source.read(EMPLOYEE), source.employee_extract(), EMPLOYEE.id)


def employee_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net changes in the employee feed, omitting reverted changes."""
    return _compute_net_changes(spark, data_dir, EMPLOYEE)


def attendance_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net changes in the attendance feed, omitting reverted changes."""
    return _compute_net_changes(spark, data_dir, ATTENDANCE)


def review_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net changes in the review feed, omitting reverted changes."""
    return _compute_net_changes(spark, data_dir, REVIEW)


def alert_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net changes in the alert feed, omitting reverted changes."""
    return _compute_net_changes(spark, data_dir, ALERT)


def employee_version_history(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Persist SCD Type 2 employee history, since the dimension keeps only the latest version."""
    source = SourceTables(spark, data_dir)
    versions = history.employee_versions(
        source.read(EMPLOYEE), source.changes(EMPLOYEE)
    )
    with open_warehouse(spark, warehouse_dir).update() as txn:
        return txn.replace(EMPLOYEE_VERSIONS, versions)


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employee transfers between each pair of departments."""
    return history.department_transfers(SourceTables(spark, data_dir).changes(EMPLOYEE))


def daily_headcount_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily active headcount per department, with joiners, leavers and transfers.

    For each day with changes, returns one row per department with nonzero opening or closing
    headcount. Joiners start the day in no department, and leavers end the day in none.
    """
    source = SourceTables(spark, data_dir)
    return staffing.headcount_movement(source.read(EMPLOYEE), source.changes(EMPLOYEE))


def point_in_time_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute attendance to each employee's departments as of the attendance date.

    Also reports figures by current department, which transfers and deletions change retroactively.
    """
    source = SourceTables(spark, data_dir)
    attendance = apply_changes(
        source.read(ATTENDANCE), source.changes(ATTENDANCE), ATTENDANCE.id
    )
    return staffing.attendance_by_historical_and_current_department(
        attendance, source.read(EMPLOYEE), source.changes(EMPLOYEE)
    )


def _compute_net_changes(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    source = SourceTables(spark, data_dir)
    return compute_net_changes(source.read(entity), source.changes(entity), entity.id)
