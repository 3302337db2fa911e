"""Analyses of performance, retention and attendance beyond the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from crewmart.plans import attendance, performance, retention
from crewmart.schemas import ALERT, ATTENDANCE, DEPARTMENT, EMPLOYEE, REVIEW
from crewmart.sources.tables import read_tables


def quarterly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarter-over-quarter review score trends for each department."""
    return performance.quarterly_performance(
        *read_tables(spark, data_dir, EMPLOYEE, REVIEW)
    )


def department_kpi_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report department averages without the weighting in ``department_kpi``."""
    tables = read_tables(spark, data_dir, DEPARTMENT, EMPLOYEE, REVIEW, ATTENDANCE)
    return performance.department_kpi_unweighted(*tables)


def department_top_performers(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Rank the top active employees in each department by review score."""
    return performance.top_performers(
        *read_tables(spark, data_dir, EMPLOYEE, REVIEW), places
    )


def employee_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews, attendance and open alerts into one row per employee."""
    tables = read_tables(spark, data_dir, EMPLOYEE, REVIEW, ATTENDANCE, ALERT)
    return performance.employee_scorecard(*tables)


def review_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarters in which an active employee was due a review but has no score."""
    return performance.review_coverage_gaps(
        *read_tables(spark, data_dir, EMPLOYEE, REVIEW)
    )


def department_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active employees by department and attrition risk level."""
    return retention.department_risk_summary(
        *read_tables(spark, data_dir, EMPLOYEE, ALERT)
    )


def department_skill_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees by department and skill, including how many are at risk of attrition."""
    return retention.department_skill_supply(
        *read_tables(spark, data_dir, EMPLOYEE, ALERT)
    )


def high_performers_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List high performers at risk of attrition, to target retention efforts."""
    return retention.high_performers_at_risk(
        *read_tables(spark, data_dir, EMPLOYEE, REVIEW, ALERT)
    )


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group daily records into absence spells to separate frequent short absences from long ones."""
    return attendance.absence_spells(*read_tables(spark, data_dir, ATTENDANCE))


def approx_monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of employees present per department and month, with totals."""
    return attendance.monthly_headcount(
        *read_tables(spark, data_dir, ATTENDANCE, EMPLOYEE)
    )


def approx_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily hours per department, as averages hide short days and overwork."""
    return attendance.hours_quantiles(
        *read_tables(spark, data_dir, ATTENDANCE, EMPLOYEE)
    )


def approx_heavy_badges(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter employee IDs, such as shared badges, that can skew department metrics."""
    return attendance.find_heavy_hitter_employees(
        *read_tables(spark, data_dir, ATTENDANCE), min_share
    )
