"""Business entity schemas and validation rules for source data."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. ``day_first`` marks a date whose source format is day-month-year."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    day_first: bool = False


@dataclass(frozen=True)
class Entity:
    """The schema of a business entity.

    ``fields`` are in CSV column order, with the id first. ``attached`` columns are populated
    after the load. ``feed`` names the entity's change data capture (CDC) table.
    """

    name: str
    fields: tuple[Field, ...]
    attached: tuple[Field, ...] = ()
    feed: str | None = None

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def label(self) -> str:
        """The table name used in load histories and data quality checks."""
        return self.name.upper()

    @property
    def columns(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields + self.attached}


DEPARTMENT = Entity(
    "department",
    (
        Field("department_id", "bigint", required=True),
        Field("department_name", max_length=100),
        Field("office_location", max_length=100),
        Field("manager_name", max_length=100),
    ),
)

EMPLOYEE = Entity(
    "employee",
    (
        Field("employee_id", "bigint", required=True),
        Field("employee_name", max_length=100),
        Field("email", max_length=150),
        Field("department", max_length=100),
        Field("designation", max_length=100),
        Field("employee_status", max_length=20),
        Field("salary", "decimal(10,2)"),
        Field("hire_date", "date", day_first=True),
    ),
    attached=(Field("employee_metadata"),),
    feed="employee_changes",
)

ATTENDANCE = Entity(
    "attendance",
    (
        Field("attendance_id", "bigint", required=True),
        Field("employee_id", "bigint"),
        Field("attendance_date", "date"),
        Field("attendance_status", max_length=20),
        Field("working_hours", "decimal(4,2)"),
    ),
    feed="attendance_changes",
)

REVIEW = Entity(
    "performance_review",
    (
        Field("review_id", "bigint", required=True),
        Field("employee_id", "bigint"),
        Field("review_period", max_length=20),
        Field("performance_score", "decimal(3,1)"),
        Field("feedback"),
    ),
    feed="review_changes",
)

ALERT = Entity(
    "attrition_alert",
    (
        Field("alert_id", "bigint", required=True),
        Field("employee_id", "bigint", required=True),
        Field("attrition_score", "decimal(5,2)", required=True),
        Field("alert_reason", max_length=255),
        Field("alert_status", max_length=20),
    ),
    feed="alert_changes",
)

ENTITIES = (DEPARTMENT, EMPLOYEE, ATTENDANCE, REVIEW, ALERT)
CDC_ENTITIES = tuple(entity for entity in ENTITIES if entity.feed)

# CDC metadata columns. In a change feed, they are followed by the row image.
CHANGE_COLUMNS = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "change_action": "string",
    "is_update": "boolean",
}

STAGED_FILE_COLUMNS = {
    "file_path": "string",
    "staged_at": "timestamp_ntz",
    "file_text": "string",
}

LOAD_HISTORY_COLUMNS = {
    "file_path": "string",
    "target_table": "string",
    "loaded_at": "timestamp_ntz",
    "loader_name": "string",
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
