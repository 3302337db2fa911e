"""Jobs that build the individual standard reports."""

from pyspark.sql import DataFrame, SparkSession

from crewmart.jobs import Dir
from crewmart.plans import views
from crewmart.plans.access import HR_ADMIN, mask_for_role
from crewmart.schemas import ALERT, ATTENDANCE, DEPARTMENT, EMPLOYEE, REVIEW
from crewmart.sources.tables import SourceTables, read_tables
from crewmart.storage.store import Table
from crewmart.warehouse.layout import ATTRITION_RISK, DEPT_PERFORMANCE
from crewmart.warehouse.setup import prepare_warehouse


def employee_profile(
    spark: SparkSession, data_dir: str, role: str = HR_ADMIN
) -> DataFrame:
    """List employees with department, location, top alert and salary, masked based on ``role``."""
    employee, *other_tables = read_tables(spark, data_dir, EMPLOYEE, DEPARTMENT, ALERT)
    return views.employee_profile(mask_for_role(employee, role), *other_tables)


def department_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headcount, average score and average daily hours per department, best score first."""
    tables = read_tables(spark, data_dir, DEPARTMENT, EMPLOYEE, REVIEW, ATTENDANCE)
    return views.department_kpi(*tables)


def employee_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the skills in each employee's metadata document."""
    return views.employee_skills(*read_tables(spark, data_dir, EMPLOYEE))


def employee_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the reviews of active employees as high, average or low performance."""
    return views.employee_performance(*read_tables(spark, data_dir, EMPLOYEE, REVIEW))


def attendance_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day counts, average hours and attendance rate per employee and month."""
    return views.attendance_trends(*read_tables(spark, data_dir, ATTENDANCE, EMPLOYEE))


def attrition_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every alert with its employee and a risk level from low to critical."""
    return views.attrition_analysis(*read_tables(spark, data_dir, EMPLOYEE, ALERT))


def dept_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Materialize headcount, average score and counts of low and top reviews per department."""
    return _materialize_report(spark, data_dir, warehouse_dir, DEPT_PERFORMANCE)


def attrition_risk(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Materialize every alert with its employee and a risk level from medium to critical."""
    return _materialize_report(spark, data_dir, warehouse_dir, ATTRITION_RISK)


def _materialize_report(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir, report: Table
) -> DataFrame:
    source = SourceTables(spark, data_dir)
    return prepare_warehouse(source, warehouse_dir, [report], rebuild=True).read(report)
