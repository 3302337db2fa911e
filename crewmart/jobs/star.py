"""Jobs that build and query the star schema tables."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewmart.jobs import Dir
from crewmart.plans import star
from crewmart.schemas import ATTENDANCE, DEPARTMENT, EMPLOYEE
from crewmart.session import run_concurrently
from crewmart.sources.tables import SourceTables
from crewmart.storage.store import Table
from crewmart.warehouse import layout
from crewmart.warehouse.catalog import open_warehouse
from crewmart.warehouse.setup import prepare_warehouse

FIRST_DAY = datetime.date(2025, 1, 1)
LAST_DAY = datetime.date(2025, 1, 7)


def dim_department(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Write every department row with a gap-free surrogate key, assigned in ID order."""
    return _build_table(spark, data_dir, warehouse_dir, layout.DIM_DEPARTMENT)


def dim_employee(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Write every employee row with a gap-free surrogate key, assigned in ID order."""
    return _build_table(spark, data_dir, warehouse_dir, layout.DIM_EMPLOYEE)


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Write the date dimension, spanning the earliest to the latest attendance date."""
    return _build_table(spark, data_dir, warehouse_dir, layout.DIM_DATE)


def fact_attendance(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Write attendance facts with their dimension keys and a gap-free surrogate key."""
    return _build_table(spark, data_dir, warehouse_dir, layout.FACT_ATTENDANCE)


def fact_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Write review facts with their dimension keys and a gap-free surrogate key."""
    return _build_table(spark, data_dir, warehouse_dir, layout.FACT_PERFORMANCE)


def star_monthly_attendance(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir = None
) -> DataFrame:
    """Report record and employee counts, hours and attendance rate per department and month."""
    return star.monthly_attendance(
        *_load_attendance_star(spark, data_dir, warehouse_dir, F.lit(True))
    )


def star_week_attendance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir = None,
    first_day: datetime.date = FIRST_DAY,
    last_day: datetime.date = LAST_DAY,
) -> DataFrame:
    """Report daily attendance and hours per location from ``first_day`` to ``last_day``."""
    in_range = F.col("attendance_date").between(first_day, last_day)
    tables = _load_attendance_star(spark, data_dir, warehouse_dir, in_range)
    return star.daily_attendance(*tables, first_day, last_day)


def calendar_range(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir = None,
    first_day: datetime.date = FIRST_DAY,
    last_day: datetime.date = LAST_DAY,
) -> DataFrame:
    """Return the stored date dimension rows from ``first_day`` to ``last_day``."""
    warehouse = prepare_warehouse(
        SourceTables(spark, data_dir), warehouse_dir, [layout.DIM_DATE]
    )
    return star.calendar_range(warehouse.read(layout.DIM_DATE), first_day, last_day)


def _build_table(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir, table: Table
) -> DataFrame:
    source = SourceTables(spark, data_dir)
    return prepare_warehouse(source, warehouse_dir, [table], rebuild=True).read(table)


def _load_attendance_star(
    spark: SparkSession, data_dir: str, warehouse_dir: Dir, predicate: Column
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the attendance facts, department dimension and date dimension.

    Reads from the warehouse if ``warehouse_dir`` is set. Otherwise derives the facts from source
    rows matching ``predicate``, skipping the surrogate key sort since no query here uses that key.
    """
    if warehouse_dir:
        snapshot = open_warehouse(spark, warehouse_dir).snapshot()
        facts = snapshot.read(layout.FACT_ATTENDANCE, tracking=True)
        return (
            facts,
            snapshot.read(layout.DIM_DEPARTMENT),
            snapshot.read(layout.DIM_DATE),
        )
    read = SourceTables(spark, data_dir).read
    department = read(DEPARTMENT)
    employee = read(EMPLOYEE)
    attendance = read(ATTENDANCE)
    department_dim, employee_dim = run_concurrently(
        spark,
        lambda: star.dim_department(department).rows,
        lambda: star.dim_employee(employee).rows,
    )
    key_lookup = star.build_dimension_key_lookup(employee, employee_dim, department_dim)
    facts = star.attendance_facts(attendance.filter(predicate), key_lookup)
    return facts, department_dim, star.dim_date(attendance.select("attendance_date"))
