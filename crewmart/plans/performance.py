"""Analyses of performance reviews.

Unlike the standard reports, these deduplicate employee rows, counting each employee id once per
department.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewmart.functions.dates import is_quarter, quarter_start
from crewmart.functions.numbers import safe_divide
from crewmart.functions.rules import is_active
from crewmart.plans.common import (
    aggregate_attendance,
    get_employee_departments,
    aggregate_open_alerts,
    aggregate_reviews,
)


def quarterly_performance(employee: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate scores by department and quarter, with the previous calendar quarter's average."""
    scored = reviews.filter(
        is_quarter("review_period") & F.col("performance_score").isNotNull()
    )
    quarterly_metrics = (
        aggregate_reviews(scored, F.col("review_period"))
        .join(get_employee_departments(employee), "employee_id")
        .groupBy("department", quarter_start("review_period").alias("quarter_start"))
        .agg(
            F.sum("scored_reviews").alias("review_count"),
            safe_divide(F.sum("score_sum"), F.sum("scored_reviews")).alias("avg_score"),
            F.sum("high_reviews").alias("high_reviews"),
            F.sum("low_reviews").alias("low_reviews"),
        )
    )
    window = Window.partitionBy("department").orderBy("quarter_start")
    is_consecutive = F.lag("quarter_start").over(window) == F.add_months(
        "quarter_start", -3
    )
    return quarterly_metrics.withColumn(
        "previous_avg_score", F.when(is_consecutive, F.lag("avg_score").over(window))
    )


def department_kpi_unweighted(
    department: DataFrame,
    employee: DataFrame,
    reviews: DataFrame,
    attendance: DataFrame,
) -> DataFrame:
    """Compute department averages, giving equal weight to each review and attendance row."""
    metrics = (
        get_employee_departments(employee)
        .join(aggregate_reviews(reviews), "employee_id", "left")
        .join(aggregate_attendance(attendance), "employee_id", "left")
        .groupBy(F.col("department").alias("department_name"))
        .agg(
            F.count("*").alias("total_employees"),
            F.sum("scored_reviews").alias("scored_reviews"),
            safe_divide(F.sum("score_sum"), F.sum("scored_reviews")).alias("avg_score"),
            F.sum("timed_records").alias("timed_records"),
            safe_divide(F.sum("hours_sum"), F.sum("timed_records")).alias(
                "avg_daily_hours"
            ),
        )
    )
    return (
        department.select("department_name")
        .distinct()
        .join(metrics, "department_name", "left")
        .fillna(0, ["total_employees", "scored_reviews", "timed_records"])
    )


def top_performers(employee: DataFrame, reviews: DataFrame, top_n: int) -> DataFrame:
    """Return each department's top active employees by mean score, breaking ties by review count.

    Spark limits each task to the best ``top_n`` rows per department before the shuffle.
    """
    review_stats = aggregate_reviews(
        reviews.filter(F.col("performance_score").isNotNull())
    )
    # Use 22 decimal places because a double is not precise enough to distinguish all means.
    exact_mean = F.col("score_sum").cast("decimal(38,22)") / F.col("scored_reviews")
    rank_window = Window.partitionBy("department").orderBy(
        exact_mean.desc(), F.desc("scored_reviews"), "employee_id"
    )
    return (
        get_employee_departments(employee.filter(is_active()))
        .join(review_stats, "employee_id")
        .withColumn("score_rank", F.row_number().over(rank_window))
        .filter(F.col("score_rank") <= top_n)
        .select(
            "department",
            F.col("score_rank").cast("bigint"),
            "employee_id",
            F.col("scored_reviews").alias("review_count"),
            safe_divide(F.col("score_sum"), F.col("scored_reviews")).alias("avg_score"),
        )
    )


def employee_scorecard(
    employee: DataFrame, reviews: DataFrame, attendance: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return one row per employee id with review, attendance and open alert metrics."""
    return (
        employee.select("employee_id")
        .distinct()
        .join(aggregate_reviews(reviews), "employee_id", "left")
        .join(aggregate_attendance(attendance), "employee_id", "left")
        .join(aggregate_open_alerts(alerts), "employee_id", "left")
        .select(
            "employee_id",
            F.zeroifnull("review_rows").alias("review_count"),
            safe_divide(F.col("score_sum"), F.col("scored_reviews")).alias("avg_score"),
            F.zeroifnull("attendance_rows").alias("attendance_rows"),
            safe_divide(F.col("present_days"), F.col("attendance_rows")).alias(
                "present_share"
            ),
            safe_divide(F.col("hours_sum"), F.col("timed_records")).alias("avg_hours"),
            F.zeroifnull("open_alerts").alias("open_alerts"),
            "top_open_score",
        )
    )


def review_coverage_gaps(employee: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find the quarters since each active employee's hire date with no scored review.

    A review is expected for a quarter if any employee was reviewed for it.
    """
    quarterly_reviews = reviews.filter(is_quarter("review_period"))
    # The quarter format allows 36,000 distinct values, which bounds the collected list.
    due_quarters = (
        quarterly_reviews.select("review_period")
        .distinct()
        .withColumn("first_day", quarter_start("review_period"))
        .agg(F.collect_list(F.struct("review_period", "first_day")))
    )
    quarters_since_hire = F.filter(
        "due", lambda quarter: quarter.first_day >= F.col("hire_date")
    )
    expected_reviews = (
        employee.filter(is_active() & F.col("hire_date").isNotNull())
        .groupBy("employee_id")
        .agg(F.min("hire_date").alias("hire_date"))
        .withColumn("due", due_quarters.scalar())
        .select("employee_id", "hire_date", F.inline(quarters_since_hire))
    )
    score_counts = quarterly_reviews.groupBy("employee_id", "review_period").agg(
        F.count("performance_score").alias("scores")
    )
    gap_kind = F.when(F.col("scores").isNull(), "MISSING").otherwise("UNSCORED")
    return (
        expected_reviews.join(score_counts, ["employee_id", "review_period"], "left")
        .filter(F.zeroifnull("scores") == 0)
        .select("employee_id", "review_period", "hire_date", gap_kind.alias("gap_kind"))
    )
