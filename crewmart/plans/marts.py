"""Reports that are materialized and refreshed. Like the ``views``, they read the raw tables.

The raw tables do not enforce unique keys, and the reports follow plain join semantics: a duplicate
employee or department row counts its reviews and attendance again. The summaries get the same
results by weighting per-employee totals, which avoids the join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewmart.functions import rules
from crewmart.functions.dates import month_start
from crewmart.functions.numbers import rounded_ratio
from crewmart.plans.common import (
    aggregate_attendance,
    aggregate_reviews,
    get_top_alerts,
)

TREND_KEYS = ("employee_id", "employee_name", "department", "attendance_month")


def trend_totals(attendance: DataFrame, employee: DataFrame) -> DataFrame:
    """Compute the sums and counts for ``attendance_trends``. They are additive in both inputs."""
    monthly_totals = aggregate_attendance(
        attendance, month_start("attendance_date").alias("attendance_month")
    )
    metric_columns = [name for name in monthly_totals.columns if name not in TREND_KEYS]
    employee_counts = employee.groupBy(
        "employee_id", "employee_name", "department"
    ).agg(F.count("*").alias("copies"))
    return monthly_totals.join(employee_counts, "employee_id").select(
        *TREND_KEYS,
        *((F.col(name) * F.col("copies")).alias(name) for name in metric_columns),
    )


def with_trend_rates(totals: DataFrame) -> DataFrame:
    """Add average working hours and attendance rate (days present as a percent of all records)."""
    avg_hours = rounded_ratio(F.col("hours_sum"), F.col("timed_records"), 4, 1)
    rate = rounded_ratio(F.col("present_days") * 100, F.col("attendance_rows"), 4, 1)
    return totals.withColumns(
        {"avg_working_hours": avg_hours, "attendance_rate_pct": rate}
    )


def attrition_risk(employee: DataFrame, alerts: DataFrame) -> DataFrame:
    """Join alerts of any status to their employees and assign one of three risk levels.

    ``alert_id`` is included so that the materialized report can be refreshed per alert.
    """
    return alerts.join(employee, "employee_id").select(
        "employee_id",
        "employee_name",
        "department",
        "attrition_score",
        "alert_reason",
        rules.watchlist_risk_level().alias("risk_level"),
        "alert_id",
    )


def top_alert(alerts: DataFrame) -> DataFrame:
    """Return each employee's highest-scoring alert and its risk level."""
    return get_top_alerts(alerts).withColumn("risk_level", rules.risk_level())


def dept_performance(
    department: DataFrame, employee: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute headcount, average score, and low and top review counts per department.

    The average's sum and count are included so that the report can be refreshed incrementally.
    """
    return with_average_score(performance_totals(department, employee, reviews))


def performance_totals(
    department: DataFrame, employee: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the sums and counts for ``dept_performance``. They are additive over employee ids."""
    metric_sources = {
        "score_sum": "score_sum",
        "scored_reviews": "scored_reviews",
        "low_performers": "low_reviews",
        "top_performers": "high_reviews",
    }
    department_metrics = (
        _count_employee_department_rows(employee)
        .join(aggregate_reviews(reviews), "employee_id", "left")
        .groupBy("department_name")
        .agg(
            F.count("*").alias("total_employees"),
            *(
                F.sum(F.col(source) * F.col("copies")).alias(name)
                for name, source in metric_sources.items()
            ),
        )
    )
    department_counts = department.groupBy("department_name").agg(
        F.count("*").alias("copies")
    )
    return department_counts.join(department_metrics, "department_name", "left").select(
        "department_name",
        F.zeroifnull("total_employees").alias("total_employees"),
        *(
            (F.zeroifnull(name) * F.col("copies")).alias(name)
            for name in metric_sources
        ),
    )


def with_average_score(totals: DataFrame) -> DataFrame:
    avg_score = rounded_ratio(F.col("score_sum"), F.col("scored_reviews"), 4, 2)
    return totals.withColumn("avg_score", avg_score)


def _count_employee_department_rows(employee: DataFrame) -> DataFrame:
    """Count the rows per employee id and department as ``copies``."""
    return employee.groupBy(
        "employee_id", F.col("department").alias("department_name")
    ).agg(F.count("*").alias("copies"))
