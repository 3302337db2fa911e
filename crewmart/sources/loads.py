"""Load specifications: which staged files go to which table, and how bad records are handled."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame

from crewmart.schemas import ALERT, ATTENDANCE, DEPARTMENT, EMPLOYEE, REVIEW, Entity
from crewmart.sources.records import (
    parse_csv_records,
    parse_json_files,
    parse_json_records,
)
from crewmart.sources.stage import FileRule, Stage

# Targets other than raw tables: whole files of employee documents, and reviews exported as JSON.
DOCUMENTS_TARGET = "EMPLOYEE_METADATA"
EXPORTED_REVIEWS_TARGET = "EXPORTED_REVIEW"

# A bulk load selects the CSV files whose path starts with its prefix.
BULK_PREFIXES = {
    DEPARTMENT: "departments.csv",
    EMPLOYEE: "employees.csv",
    ATTENDANCE: "attendance.csv",
    REVIEW: "performance_review.csv",
    ALERT: "attrition_alert.csv",
}

# An auto-ingest load selects the CSV files whose path contains its keyword.
AUTO_INGEST_KEYWORDS = {
    EMPLOYEE: "employee",
    ATTENDANCE: "attendance",
    REVIEW: "performance",
    ALERT: "attrition",
}

# The JSON keys of an exported review, in the order of the review's fields.
REVIEW_JSON_KEYS = (
    "reviewId",
    "employeeId",
    "reviewPeriod",
    "performanceScore",
    "feedback",
)


class OnError(Enum):
    CONTINUE = "skip the bad record and load the rest of its file"
    SKIP_FILE = "load nothing of a file that has a bad record"


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for one load. ``read`` parses staged files into validated records.

    Auto-ingest loads have a ``loader_name`` and on-demand loads have a ``request_no``. Only
    on-demand loads retry files that an earlier load skipped.
    """

    target: str
    rule: FileRule
    read: Callable[[Stage, DataFrame], DataFrame]
    on_error: OnError = OnError.CONTINUE
    loader_name: str | None = None
    request_no: int | None = None


def make_csv_reader(entity: Entity) -> Callable[[Stage, DataFrame], DataFrame]:
    return lambda stage, files: parse_csv_records(stage.lines(files), entity)


def _read_documents(stage: Stage, files: DataFrame) -> DataFrame:
    return parse_json_files(stage.texts(files))


def _read_exported_reviews(stage: Stage, files: DataFrame) -> DataFrame:
    return parse_json_records(stage.texts(files), REVIEW, REVIEW_JSON_KEYS)


BULK_CSV_LOADS = {
    entity: LoadSpec(
        entity.label, FileRule(prefix=prefix, suffix=".csv"), make_csv_reader(entity)
    )
    for entity, prefix in BULK_PREFIXES.items()
}
BULK_DOCUMENT_LOAD = LoadSpec(
    DOCUMENTS_TARGET,
    FileRule(prefix="employee_metadata.json", suffix=".json"),
    _read_documents,
)
BULK_LOADS = (*BULK_CSV_LOADS.values(), BULK_DOCUMENT_LOAD)

AUTO_INGEST_CSV_LOADS = {
    entity: LoadSpec(
        entity.label,
        FileRule(keyword=keyword, suffix=".csv"),
        make_csv_reader(entity),
        OnError.SKIP_FILE,
        f"feed_{entity.name}",
    )
    for entity, keyword in AUTO_INGEST_KEYWORDS.items()
}
AUTO_INGEST_DOCUMENT_LOAD = LoadSpec(
    DOCUMENTS_TARGET,
    FileRule(keyword="employee", suffix=".json"),
    _read_documents,
    loader_name="feed_employee_metadata",
)
AUTO_INGEST_LOADS = (*AUTO_INGEST_CSV_LOADS.values(), AUTO_INGEST_DOCUMENT_LOAD)

REVIEW_EXPORT_LOAD = LoadSpec(
    EXPORTED_REVIEWS_TARGET,
    FileRule(keyword="performance_review", suffix=".json"),
    _read_exported_reviews,
)


def parse_load_request(request: str, request_no: int) -> LoadSpec:
    """The load that a request of the form ``TARGET:ON_ERROR:PATTERN`` asks for."""
    loads = {load.target: load for load in (*BULK_LOADS, REVIEW_EXPORT_LOAD)}
    match request.split(":", 2):
        case [target, mode, pattern] if target in loads and mode in OnError.__members__:
            file_filter = FileRule(pattern=pattern)
            return replace(
                loads[target],
                rule=file_filter,
                on_error=OnError[mode],
                request_no=request_no,
            )
    raise ValueError(
        f"{request!r} must read TARGET:ON_ERROR:PATTERN, with one of the targets "
        f"{', '.join(loads)} and one of the modes {', '.join(OnError.__members__)}."
    )
