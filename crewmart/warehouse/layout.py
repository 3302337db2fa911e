"""Warehouse table definitions.

``raw`` holds records as loaded, ``core`` the star schema and ``mart`` the materialized reports.
``landing`` holds ingested JSON data, and ``ops`` the job state and history from previous runs.
"""

from crewmart.plans.marts import TREND_KEYS
from crewmart.plans.star import DIMENSION_KEYS, EMPLOYEE_COLUMNS
from crewmart.schemas import (
    ALERT,
    ATTENDANCE,
    CHANGE_COLUMNS,
    CDC_ENTITIES,
    DEPARTMENT,
    EMPLOYEE,
    ENTITIES,
    LOAD_HISTORY_COLUMNS,
    REVIEW,
    Entity,
)
from crewmart.storage.store import Table


def _entity_columns(entity: Entity, *names: str) -> dict[str, str]:
    return {name: entity.columns[name] for name in names}


def _bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# Lineage columns: the source file and position of a loaded record or an employee document.
_LINEAGE_COLUMNS = {"file_path": "string", "position": "bigint"}
_DOCUMENT_LINEAGE_COLUMNS = {"source_path": "string", "source_index": "bigint"}

RAW = {
    entity: Table(
        "raw",
        entity.name,
        entity.columns,
        tracking=_LINEAGE_COLUMNS
        | (_DOCUMENT_LINEAGE_COLUMNS if entity is EMPLOYEE else {}),
        key=(entity.id,),
    )
    for entity in ENTITIES
}

# Employee JSON files as delivered, and the individual documents extracted from them.
LANDED_DOCUMENTS = Table(
    "landing", "employee_metadata", _string_columns("file_path", "document")
)
UNPACKED_DOCUMENTS = Table(
    "landing",
    "employee_document",
    _LINEAGE_COLUMNS | _bigint_columns("employee_id") | _string_columns("document"),
)
LANDED_REVIEWS = Table("landing", "exported_review", _LINEAGE_COLUMNS | REVIEW.columns)

DIM_DEPARTMENT = Table(
    "core", "dim_department", _bigint_columns("department_key") | DEPARTMENT.columns
)
DIM_EMPLOYEE = Table(
    "core",
    "dim_employee",
    _bigint_columns("employee_key") | _entity_columns(EMPLOYEE, *EMPLOYEE_COLUMNS),
    key=("employee_id",),
)
DIM_DATE = Table("core", "dim_date", {"date_key": "bigint", "full_date": "date"})
FACT_ATTENDANCE = Table(
    "core",
    "fact_attendance",
    _bigint_columns("attendance_key", "attendance_id", *DIMENSION_KEYS, "date_key")
    | _entity_columns(ATTENDANCE, "attendance_status", "working_hours"),
    tracking=_bigint_columns("month_key"),
    key=("attendance_id",),
    partition_by=("month_key",),
)
FACT_PERFORMANCE = Table(
    "core",
    "fact_performance",
    _bigint_columns("review_key", "review_id", *DIMENSION_KEYS)
    | _entity_columns(REVIEW, "review_period", "performance_score", "feedback"),
    key=("review_id",),
)
DIMENSIONS = (DIM_DEPARTMENT, DIM_EMPLOYEE, DIM_DATE)
STAR_TABLES = (*DIMENSIONS, FACT_ATTENDANCE, FACT_PERFORMANCE)

EMPLOYEE_VERSIONS = Table(
    "core",
    "employee_versions",
    _bigint_columns("employee_id", "change_id")
    | {
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    }
    | _entity_columns(
        EMPLOYEE, "department", "designation", "employee_status", "salary"
    ),
)

DEPT_PERFORMANCE = Table(
    "mart",
    "dept_performance",
    {
        "department_name": "string",
        "total_employees": "bigint",
        "avg_score": "decimal(4,2)",
    }
    | _bigint_columns("low_performers", "top_performers"),
    tracking={"score_sum": "decimal(38,2)", "scored_reviews": "bigint"},
)
ATTRITION_RISK = Table(
    "mart",
    "attrition_risk",
    _entity_columns(EMPLOYEE, "employee_id", "employee_name", "department")
    | _entity_columns(ALERT, "attrition_score", "alert_reason")
    | _string_columns("risk_level"),
    tracking=_bigint_columns("alert_id"),
    key=("alert_id",),
)
STANDARD_REPORTS = (DEPT_PERFORMANCE, ATTRITION_RISK)
STANDARD_TABLES = (*RAW.values(), *STAR_TABLES, *STANDARD_REPORTS)

# These reports are only materialized once their own job has run against the warehouse.
MONTHLY_ATTENDANCE = Table(
    "mart",
    "monthly_attendance",
    _entity_columns(EMPLOYEE, "employee_id", "employee_name", "department")
    | {"attendance_month": "date"}
    | _bigint_columns("present_days", "absent_days", "half_days")
    | {"avg_working_hours": "decimal(4,1)", "attendance_rate_pct": "decimal(4,1)"},
    tracking=_bigint_columns("attendance_rows", "timed_records")
    | {"hours_sum": "decimal(38,2)"},
    key=TREND_KEYS,
)
TOP_ALERT = Table(
    "mart",
    "top_alert",
    _bigint_columns("employee_id", "alert_count")
    | _entity_columns(ALERT, "alert_id", "attrition_score", "alert_status")
    | _string_columns("risk_level"),
    key=("employee_id",),
)

LOAD_HISTORY = Table(
    "ops",
    "load_history",
    LOAD_HISTORY_COLUMNS
    | _bigint_columns("rows_parsed", "rows_loaded", "error_count", "first_error_line")
    | _string_columns("load_status"),
    tracking={"request_no": "bigint", "on_error": "string", "file_skipped": "boolean"},
)
QUARANTINE = Table(
    "ops",
    "quarantine",
    _string_columns("target_table")
    | _LINEAGE_COLUMNS
    | _string_columns("bad_column", "reason", "record_text"),
    key=("target_table", "file_path"),
)
QUARANTINED_LINES = Table(
    "ops",
    "quarantined_lines",
    _string_columns("target_table", "file_path")
    | _bigint_columns("line_number")
    | _string_columns("bad_column", "reason", "line_text"),
)

# The latest change applied per ID to each raw table and to the employee dimension. Used to
# detect out-of-order or replayed changes, even if the row has since been deleted.
APPLIED_CHANGES = {
    entity: Table(
        "ops",
        f"applied_{entity.feed}",
        _bigint_columns(entity.id, "change_id"),
        key=(entity.id,),
    )
    for entity in CDC_ENTITIES
}
DIMENSION_CHANGES = Table(
    "ops",
    "applied_dimension_changes",
    _bigint_columns("employee_id", "change_id"),
    key=("employee_id",),
)

# Change feed files that scheduled cycles have fully processed.
PROCESSED_FEED_FILES = Table(
    "ops",
    "taken_feed_files",
    {
        "file_path": "string",
        "file_size": "bigint",
        "file_modification_time": "timestamp",
    },
)

# Records awaiting a late-arriving employee or department, and records already loaded as facts.
PENDING = {
    entity: Table(
        "ops",
        f"pending_{entity.name}",
        entity.columns | _bigint_columns("arrived_cycle"),
        tracking=_bigint_columns("change_id"),
    )
    for entity in (ATTENDANCE, REVIEW)
}
FACT_LOADS = {
    entity: Table(
        "ops",
        f"loaded_{entity.name}",
        _bigint_columns(entity.id, "employee_id", "arrived_cycle", "loaded_cycle")
        | _string_columns("department_name"),
    )
    for entity in PENDING
}

RESTATEMENTS = Table(
    "ops",
    "restatements",
    {"fact_table": "string", "source_id": "bigint", "restatement": "string"}
    | _bigint_columns("facts_before", "facts_after")
    | dict.fromkeys(["total_before", "total_after"], "decimal(18,2)"),
    tracking=_bigint_columns("run"),
)

SEEN_CHANGES = Table(
    "ops",
    "seen_changes",
    _string_columns("feed_name") | CHANGE_COLUMNS | {"hour_start": "timestamp_ntz"},
)
CHANGE_ACTIVITY = Table(
    "ops",
    "change_activity",
    {"feed_name": "string", "hour_start": "timestamp_ntz"}
    | _bigint_columns("change_count", "insert_count", "update_count", "delete_count"),
)
