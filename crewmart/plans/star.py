"""Star schema dimension and fact tables, and the reports built on them."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewmart.functions.dates import date_key, date_range, month_key, month_start
from crewmart.functions.numbers import exact_sum, rounded_ratio
from crewmart.functions.rules import is_absent, is_half_day, is_present
from crewmart.operators.joins import LookupTable, join_summary
from crewmart.operators.numbering import KeyAssignment, assign_ordered_keys

# Each dimension's columns after its surrogate key. They also set the sort order for key assignment.
DEPARTMENT_COLUMNS = (
    "department_id",
    "department_name",
    "office_location",
    "manager_name",
)
EMPLOYEE_COLUMNS = (
    "employee_id",
    "employee_name",
    "email",
    "designation",
    "employee_status",
    "salary",
    "hire_date",
)

DIMENSION_KEYS = ("employee_key", "department_key")


def dim_department(department: DataFrame, after: int = 0) -> KeyAssignment:
    """Assign a surrogate ``department_key`` to every department row."""
    df = department.select(*DEPARTMENT_COLUMNS)
    return assign_ordered_keys(df, "department_key", DEPARTMENT_COLUMNS, after)


def dim_employee(employee: DataFrame, after: int = 0) -> KeyAssignment:
    """Assign a surrogate ``employee_key`` to every employee row, regardless of status."""
    df = employee.select(*EMPLOYEE_COLUMNS)
    return assign_ordered_keys(df, "employee_key", EMPLOYEE_COLUMNS, after)


def dim_date(dates: DataFrame) -> DataFrame:
    """Return one row per day from the earliest to the latest date in single-column ``dates``."""
    (date_column,) = dates.columns
    bounds = dates.agg(
        F.min(date_column).alias("first"), F.max(date_column).alias("last")
    )
    full_date = F.explode(date_range(F.col("first"), F.col("last"))).alias("full_date")
    return bounds.select(full_date).select(
        date_key(F.col("full_date")).alias("date_key"), "full_date"
    )


def build_dimension_key_lookup(
    employee: DataFrame,
    employee_dim: DataFrame,
    department_dim: DataFrame,
    named: bool = True,
) -> LookupTable:
    """Build a lookup from ``employee_id`` to its dimension keys.

    ``employee`` is the raw table, the only source of an employee's department. Pre-joining it to
    ``employee_dim`` and ``department_dim`` leaves a single join for the large tables. Duplicate
    ids and department names fan out to multiple rows. If ``named`` is false, ``department_name``
    is dropped so that more employees fit in a broadcast.
    """
    assignments = employee.select(
        "employee_id", F.col("department").alias("department_name")
    )
    lookup_df = assignments.join(
        department_dim.select("department_name", "department_key"), "department_name"
    ).join(employee_dim.select("employee_id", "employee_key"), "employee_id")
    return LookupTable(
        lookup_df if named else lookup_df.drop("department_name"), "employee_id"
    )


def attendance_facts(attendance: DataFrame, keys: LookupTable) -> DataFrame:
    """Join attendance records to their dimension keys, dropping unmatched records."""
    attendance_date_key = date_key(F.col("attendance_date"))
    return keys.join_to(attendance).select(
        "attendance_id",
        *DIMENSION_KEYS,
        attendance_date_key.alias("date_key"),
        "attendance_status",
        "working_hours",
        month_key(attendance_date_key).alias("month_key"),
    )


def review_facts(reviews: DataFrame, keys: LookupTable) -> DataFrame:
    """Join reviews to their dimension keys, dropping unmatched reviews."""
    return keys.join_to(reviews).select(
        "review_id", *DIMENSION_KEYS, "review_period", "performance_score", "feedback"
    )


def find_stale_facts(
    facts: DataFrame,
    source: DataFrame,
    employee_dim: DataFrame,
    id_column: str,
    measure: str,
) -> DataFrame:
    """Find ids whose stored ``facts`` differ from their unique source record or no longer have one.

    Returns ``restatement``, ``facts_before`` and ``total_before`` for each id. The department is
    not compared, so a transfer does not trigger a restatement.
    """
    _key, _id, *value_columns = (
        name for name in facts.columns if name not in DIMENSION_KEYS
    )
    if "date_key" in value_columns:
        source = source.withColumn("date_key", date_key(F.col("attendance_date")))
    compared_values = F.struct("employee_id", *value_columns)
    restatement = F.when(F.count("record") == 0, "REMOVED").when(
        F.bool_or(F.col("record") != compared_values), "REPLACED"
    )
    return (
        facts.join(
            employee_dim.select("employee_key", "employee_id"), "employee_key", "left"
        )
        .join(
            source.select(id_column, compared_values.alias("record")), id_column, "left"
        )
        .groupBy(id_column)
        .agg(
            restatement.alias("restatement"),
            F.count("*").alias("facts_before"),
            exact_sum(measure).alias("total_before"),
        )
        .filter(F.col("restatement").isNotNull())
    )


def calendar_range(
    date_dim: DataFrame, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Filter the date dimension to dates from ``start`` to ``end``, inclusive."""
    return date_dim.filter(F.col("full_date").between(start, end))


def monthly_attendance(
    facts: DataFrame, department_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Aggregate row and employee counts, hours and attendance rate by department key and month."""
    months = date_dim.select(
        month_key(F.col("date_key")).alias("month_key"),
        month_start("full_date").alias("attendance_month"),
    ).distinct()
    present_pct = rounded_ratio(F.count_if(is_present()) * 100, F.count("*"), 4, 1)
    metrics = facts.groupBy("department_key", "month_key").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("employee_key").alias("employee_keys"),
        exact_sum("working_hours").alias("total_hours"),
        present_pct.alias("attendance_rate_pct"),
    )
    enriched_metrics = metrics.join(months, "month_key").join(
        department_dim, "department_key"
    )
    return enriched_metrics.select(
        "department_key",
        "attendance_month",
        "department_name",
        "office_location",
        "fact_rows",
        "employee_keys",
        "total_hours",
        "attendance_rate_pct",
    )


def daily_attendance(
    facts: DataFrame,
    department_dim: DataFrame,
    date_dim: DataFrame,
    start: datetime.date,
    end: datetime.date,
) -> DataFrame:
    """Return attendance and hours per location and calendar day in a range, even without facts.

    Only the month partitions of ``facts`` that overlap the range are read.
    """
    dates = calendar_range(date_dim, start, end)
    bounds = date_key(F.lit(start)), date_key(F.lit(end))
    facts_in_range = facts.filter(
        F.col("month_key").between(*map(month_key, bounds))
        & F.col("date_key").between(*bounds)
    )
    count_exprs = {
        "fact_rows": F.count("*"),
        "present_rows": F.count_if(is_present()),
        "absent_rows": F.count_if(is_absent()),
        "half_day_rows": F.count_if(is_half_day()),
    }
    metrics = (
        facts_in_range.groupBy("date_key", "department_key")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            exact_sum("working_hours").alias("total_hours"),
        )
        .join(department_dim, "department_key")
        .groupBy("date_key", "office_location")
        .agg(*(F.sum(name).alias(name) for name in [*count_exprs, "total_hours"]))
    )
    # The date dimension has no gaps, so its dates in the range can be generated from min and max.
    date_sequence = dates.agg(date_range(F.min("full_date"), F.max("full_date")))
    date_spine = (
        department_dim.select("office_location")
        .distinct()
        .withColumn("days", date_sequence.scalar())
        .select("office_location", F.explode("days").alias("full_date"))
        .withColumn("date_key", date_key(F.col("full_date")))
    )
    return join_summary(
        date_spine, metrics, ["date_key", "office_location"], "left"
    ).select(
        "full_date",
        "office_location",
        *(F.zeroifnull(name).alias(name) for name in count_exprs),
        F.col("total_hours").cast("decimal(18,2)"),
    )
