"""The six reports that are published as views.

Catalog views require a SQL definition, so these are written in Spark SQL with a placeholder in
braces for each raw table. The catalog and the jobs share the same SQL.

The raw tables enforce no keys, and the reports follow plain join semantics: a duplicate employee
or department row counts its reviews and attendance again. The aggregate reports produce the same
results by weighting per-employee totals, which avoids the join fan-out.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from crewmart.functions.documents import parse_document_sql
from crewmart.functions.numbers import exact_sum_sql, rounded_ratio_sql
from crewmart.functions.rules import PERFORMANCE_CATEGORY, RISK_LEVEL
from crewmart.plans.common import TOP_ALERT_SQL
from crewmart.schemas import ALERT, ATTENDANCE, DEPARTMENT, EMPLOYEE, REVIEW, Entity


@dataclass(frozen=True)
class View:
    """A report computed from the raw tables at query time."""

    name: str
    inputs: tuple[Entity, ...]
    text: str

    def __call__(self, *tables: DataFrame) -> DataFrame:
        """Run the view's query against DataFrames passed in the order of ``inputs``."""
        tables_by_name = {
            entity.name: df for entity, df in zip(self.inputs, tables, strict=True)
        }
        return tables[0].sparkSession.sql(self.text, **tables_by_name)


def _weighted_mean_sql(
    total: str, count: str, weight_column: str, precision: int
) -> str:
    weight = f"(copies * CAST(coalesce({weight_column}, 1) AS DECIMAL(20, 0)))"
    return rounded_ratio_sql(
        f"sum({total} * {weight})", f"sum({count} * {weight})", precision, 1
    )


# Employees with a matching department, with their office location and highest-scoring alert. The
# null-safe join lets adaptive query execution split a partition skewed by one employee id.
employee_profile = View(
    "employee_profile",
    (EMPLOYEE, DEPARTMENT, ALERT),
    f"""
    SELECT e.employee_id, employee_name, designation, salary, department_name, office_location,
        top.attrition_score, top.alert_status
    FROM {{employee}} e
    JOIN {{department}} d ON e.department = d.department_name
    LEFT JOIN (
        SELECT employee_id, {TOP_ALERT_SQL} AS top FROM {{attrition_alert}} GROUP BY employee_id
    ) a ON e.employee_id <=> a.employee_id
    """,
)

# Headcount, average score and average hours per department, by descending score. The averages
# cover the cross product of each employee's reviews and attendance, so scores are weighted by the
# employee's attendance row count and hours by their review count.
department_kpi = View(
    "department_kpi",
    (DEPARTMENT, EMPLOYEE, REVIEW, ATTENDANCE),
    f"""
    WITH staff AS (
        SELECT employee_id, department AS department_name, count(*) AS copies
        FROM {{employee}} GROUP BY ALL
    ), reviews AS (
        SELECT employee_id, count(*) AS review_rows, count(performance_score) AS scored_reviews,
            {exact_sum_sql("performance_score")} AS score_sum
        FROM {{performance_review}} GROUP BY employee_id
    ), days AS (
        SELECT employee_id, count(*) AS attendance_rows, count(working_hours) AS timed_records,
            {exact_sum_sql("working_hours")} AS hours_sum
        FROM {{attendance}} GROUP BY employee_id
    ), figures AS (
        SELECT department_name, count(*) AS employees,
            {_weighted_mean_sql("score_sum", "scored_reviews", "attendance_rows", 3)} AS score,
            {_weighted_mean_sql("hours_sum", "timed_records", "review_rows", 4)} AS hours
        FROM staff LEFT JOIN reviews USING (employee_id) LEFT JOIN days USING (employee_id)
        GROUP BY department_name
    )
    SELECT department_name, zeroifnull(employees) AS total_employees,
        score AS avg_department_score, hours AS avg_daily_hours
    FROM (SELECT DISTINCT department_name FROM {{department}})
    LEFT JOIN figures USING (department_name)
    ORDER BY avg_department_score DESC NULLS FIRST
    """,
)

# One row for each element of the skills array in an employee's JSON metadata.
employee_skills = View(
    "employee_skills",
    (EMPLOYEE,),
    f"""
    SELECT employee_id, employee_name, explode(
        try_variant_get({parse_document_sql("employee_metadata")}, '$.skills', 'array<string>')
    ) AS skill
    FROM {{employee}}
    WHERE employee_metadata IS NOT NULL
    """,
)

# The reviews of active employees, each with its performance category.
employee_performance = View(
    "employee_performance",
    (EMPLOYEE, REVIEW),
    f"""
    SELECT employee_id, employee_name, designation, department, review_period, performance_score,
        feedback, {PERFORMANCE_CATEGORY} AS performance_category
    FROM {{performance_review}} r JOIN {{employee}} e USING (employee_id)
    WHERE employee_status = 'ACTIVE'
    """,
)

# Present, absent and half-day counts, average hours and attendance rate per employee and month.
# The rate is present days as a percentage of all records, regardless of status.
attendance_trends = View(
    "attendance_trends",
    (ATTENDANCE, EMPLOYEE),
    f"""
    WITH monthly AS (
        SELECT employee_id, trunc(attendance_date, 'month') AS attendance_month,
            count(*) AS records, count(working_hours) AS timed_records,
            {exact_sum_sql("working_hours")} AS hours_sum,
            count_if(attendance_status = 'PRESENT') AS present,
            count_if(attendance_status = 'ABSENT') AS absent,
            count_if(attendance_status = 'HALF_DAY') AS half
        FROM {{attendance}} GROUP BY ALL
    ), staff AS (
        SELECT employee_id, employee_name, department, count(*) AS copies
        FROM {{employee}} GROUP BY ALL
    )
    SELECT employee_id, employee_name, department, attendance_month,
        present * copies AS present_days, absent * copies AS absent_days,
        half * copies AS half_days,
        {rounded_ratio_sql("hours_sum", "timed_records", 4, 1)} AS avg_working_hours,
        {rounded_ratio_sql("present * 100", "records", 4, 1)} AS attendance_rate_pct
    FROM monthly JOIN staff USING (employee_id)
    """,
)

# Every alert, regardless of status, with employee details and one of four risk levels.
attrition_analysis = View(
    "attrition_analysis",
    (EMPLOYEE, ALERT),
    f"""
    SELECT employee_id, employee_name, designation, department, attrition_score, alert_reason,
        alert_status, {RISK_LEVEL} AS risk_level
    FROM {{attrition_alert}} a JOIN {{employee}} e USING (employee_id)
    """,
)

VIEWS = (
    employee_profile,
    department_kpi,
    employee_skills,
    employee_performance,
    attendance_trends,
    attrition_analysis,
)
