"""History reports built from change feeds: employee versions, transfers and hourly activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewmart.operators.changes import is_delete, is_insert
from crewmart.operators.joins import join_summary
from crewmart.operators.ranking import with_next_value
from crewmart.schemas import CHANGE_COLUMNS

_VERSIONED_COLUMNS = ("department", "designation", "employee_status", "salary")


def employee_versions(employee: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with each version valid until the employee's next change of any type.

    The rows of ``employee`` are the initial versions; they have no ``change_id`` or ``valid_from``.
    """
    first_changes = changes.groupBy("employee_id").agg(
        F.min_by("changed_at", "change_id").alias("valid_to")
    )
    initial_versions = join_summary(
        employee.select("employee_id", *_VERSIONED_COLUMNS),
        first_changes,
        ["employee_id"],
        "left",
    )
    distinct_changes = changes.select(
        *CHANGE_COLUMNS, "employee_id", *_VERSIONED_COLUMNS
    ).distinct()
    later_versions = (
        with_next_value(
            distinct_changes, "employee_id", "change_id", F.col("changed_at")
        )
        .filter(is_insert())
        .withColumnsRenamed({"changed_at": "valid_from", "successor": "valid_to"})
    )
    return later_versions.unionByName(
        initial_versions, allowMissingColumns=True
    ).select(
        "employee_id",
        "change_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *_VERSIONED_COLUMNS,
    )


def department_transfers(changes: DataFrame) -> DataFrame:
    """Count transfers per department pair by comparing each update's preimage and postimage."""
    distinct_changes = changes.select(
        *CHANGE_COLUMNS, "employee_id", "department"
    ).distinct()
    change_struct = F.struct(
        (is_insert() & F.col("is_update")).alias("is_new_image"),
        "department",
        "changed_at",
    )
    is_old_image = is_delete() & F.col("is_update")
    department_changed = ~F.col("department").eqNullSafe(F.col("successor.department"))
    return (
        with_next_value(distinct_changes, "employee_id", "change_id", change_struct)
        .filter(is_old_image & F.col("successor.is_new_image") & department_changed)
        .groupBy(
            F.col("department").alias("from_department"),
            F.col("successor.department").alias("to_department"),
        )
        .agg(
            F.count("*").alias("transfer_count"),
            F.count_distinct("employee_id").alias("employee_count"),
            F.max("successor.changed_at").alias("last_transfer_at"),
        )
    )


def hourly_activity(changes: DataFrame) -> DataFrame:
    """Count changes by type per ``feed_name`` and ``hour_start``. An update counts once."""
    is_update = F.col("is_update")
    return changes.groupBy("feed_name", "hour_start").agg(
        F.count("*").alias("change_count"),
        F.count_if(is_insert() & ~is_update).alias("insert_count"),
        F.count_if(is_insert() & is_update).alias("update_count"),
        F.count_if(is_delete() & ~is_update).alias("delete_count"),
    )
