"""Jobs that read salaries under the masking policy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crewmart.jobs import Dir
from crewmart.operators.frames import prepend_literal_columns, union_all
from crewmart.plans import pay, views
from crewmart.plans.access import ACCOUNT_ADMIN, HR_ADMIN, HR_ANALYST, mask_for_role
from crewmart.schemas import ALERT, DEPARTMENT, EMPLOYEE
from crewmart.sources.tables import SourceTables, read_tables
from crewmart.warehouse.layout import DIM_EMPLOYEE
from crewmart.warehouse.setup import prepare_warehouse


def masked_dim_employee(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: Dir = None,
    roles: Sequence[str] = (ACCOUNT_ADMIN, HR_ADMIN, HR_ANALYST, "GUEST"),
) -> DataFrame:
    """Read the stored employee dimension once per role. Masking is applied on read only."""
    warehouse = prepare_warehouse(
        SourceTables(spark, data_dir), warehouse_dir, [DIM_EMPLOYEE]
    )
    employees = warehouse.read(DIM_EMPLOYEE)
    return union_all(
        prepend_literal_columns(mask_for_role(employees, role), role_name=role)
        for role in roles
    )


def masked_employee_profile(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = (HR_ADMIN, HR_ANALYST)
) -> DataFrame:
    """Read the employee profile once per role to show that masking propagates through a view."""
    employee, *other_tables = read_tables(spark, data_dir, EMPLOYEE, DEPARTMENT, ALERT)
    return union_all(
        prepend_literal_columns(
            views.employee_profile(mask_for_role(employee, role), *other_tables),
            role_name=role,
        )
        for role in roles
    )


def masked_salary_report(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = (HR_ADMIN, HR_ANALYST)
) -> DataFrame:
    """Report pay per department for each role. Aggregates do not leak masked salaries."""
    employee = SourceTables(spark, data_dir).read(EMPLOYEE)
    return union_all(
        prepend_literal_columns(pay.salary_report(employee, role), role_name=role)
        for role in roles
    )


def salary_position(
    spark: SparkSession, data_dir: str, role: str = HR_ADMIN
) -> DataFrame:
    """Compare each active employee's salary to peers with the same job title, for pay reviews."""
    return pay.salary_position(*read_tables(spark, data_dir, EMPLOYEE), role)
