"""Per-employee aggregates shared across reports.

Reports aggregate attendance, reviews and alerts to one row per employee before any join. Most of
that work is map-side partial aggregation, so a hot key, such as a shared badge id, contributes
only a few rows to the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewmart.functions.numbers import exact_sum
from crewmart.functions.rules import (
    is_absent,
    is_half_day,
    is_high_score,
    is_low_score,
    is_open,
    is_present,
)

# Selects a group's highest-scoring alert. Ties are broken by lowest id, then lowest status.
TOP_ALERT_SQL = """min_by(
    struct(alert_id, attrition_score, alert_status),
    struct(
        isnull(attrition_score), -attrition_score,
        isnull(alert_id), alert_id,
        isnull(alert_status), alert_status
    )
)"""


def get_employee_departments(employee: DataFrame) -> DataFrame:
    """Return the distinct pairs of employee id and department."""
    return employee.select("employee_id", "department").distinct()


def aggregate_reviews(reviews: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute additive review metrics per employee. Spark prunes any that are unused."""
    return reviews.groupBy("employee_id", *extra_keys).agg(
        F.count("*").alias("review_rows"),
        F.count("performance_score").alias("scored_reviews"),
        exact_sum("performance_score").alias("score_sum"),
        F.count_if(is_high_score()).alias("high_reviews"),
        F.count_if(is_low_score()).alias("low_reviews"),
    )


def aggregate_attendance(attendance: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute additive attendance metrics per employee. Spark prunes any that are unused."""
    return attendance.groupBy("employee_id", *extra_keys).agg(
        F.count("*").alias("attendance_rows"),
        F.count("working_hours").alias("timed_records"),
        exact_sum("working_hours").alias("hours_sum"),
        F.count_if(is_present()).alias("present_days"),
        F.count_if(is_absent()).alias("absent_days"),
        F.count_if(is_half_day()).alias("half_days"),
    )


def aggregate_open_alerts(alerts: DataFrame) -> DataFrame:
    """Return the count and maximum score of each employee's open alerts."""
    return (
        alerts.filter(is_open())
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("open_alerts"),
            F.max("attrition_score").alias("top_open_score"),
        )
    )


def get_top_alerts(alerts: DataFrame) -> DataFrame:
    """Return each employee's alert count and highest-scoring alert, regardless of status."""
    return (
        alerts.groupBy("employee_id")
        .agg(F.count("*").alias("alert_count"), F.expr(TOP_ALERT_SQL).alias("top"))
        .select("employee_id", "alert_count", "top.*")
    )
