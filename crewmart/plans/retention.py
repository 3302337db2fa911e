"""Attrition risk reports by department, by skill and for high performers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewmart.functions import rules
from crewmart.functions.dates import is_quarter, quarter_start
from crewmart.functions.documents import parse_document, get_string_elements
from crewmart.functions.numbers import share
from crewmart.functions.rules import CRITICAL_RISK, HIGH_RISK, MEDIUM_RISK, is_active
from crewmart.operators.joins import join_summary
from crewmart.operators.ranking import last_per_key
from crewmart.plans.common import get_employee_departments, aggregate_open_alerts


def department_risk_summary(employee: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count each department's active employees by the risk level of their highest open alert."""
    risk = F.col("top_open_score")
    return (
        get_employee_departments(employee.filter(is_active()))
        .join(aggregate_open_alerts(alerts), "employee_id", "left")
        .groupBy("department")
        .agg(
            F.count("*").alias("active_employees"),
            F.count_if(risk >= CRITICAL_RISK).alias("critical_risk"),
            F.count_if((risk >= HIGH_RISK) & (risk < CRITICAL_RISK)).alias("high_risk"),
            F.count_if((risk >= MEDIUM_RISK) & (risk < HIGH_RISK)).alias("medium_risk"),
            F.count_if(risk < MEDIUM_RISK).alias("low_risk"),
            F.count_if(risk.isNull()).alias("no_open_alert"),
            share(risk >= HIGH_RISK).alias("at_risk_share"),
        )
    )


def department_skill_supply(employee: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count active employees, and those at risk of attrition, per department and skill."""
    skills = get_string_elements(parse_document("employee_metadata"), "skills")
    active_employees = join_summary(
        employee.filter(is_active()),
        _get_at_risk_employees(alerts),
        ["employee_id"],
        "left",
    )
    return (
        active_employees.select(
            "department",
            F.explode(skills).alias("skill"),
            "employee_id",
            F.col("attrition_score").isNotNull().alias("is_at_risk"),
        )
        .distinct()
        .groupBy("department", "skill")
        .agg(
            F.count("*").alias("holders"),
            F.count_if("is_at_risk").alias("holders_at_risk"),
        )
    )


def high_performers_at_risk(
    employee: DataFrame, reviews: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Find active employees with a high latest review score and an open high or critical alert."""
    scored_reviews = reviews.filter(
        is_quarter("review_period") & F.col("performance_score").isNotNull()
    ).drop("feedback")
    sort_key = F.struct(
        quarter_start("review_period"), "review_id", "performance_score"
    )
    return (
        last_per_key(scored_reviews, "employee_id", sort_key)
        .filter(rules.is_high_score())
        .join(_get_at_risk_employees(alerts), "employee_id")
        .join(
            employee.filter(is_active()).select("employee_id").distinct(), "employee_id"
        )
        .select(
            "employee_id",
            "review_period",
            "performance_score",
            "attrition_score",
            rules.risk_level().alias("risk_level"),
        )
    )


def _get_at_risk_employees(alerts: DataFrame) -> DataFrame:
    """Return each employee's maximum ``attrition_score`` among open high or critical alerts."""
    at_risk = aggregate_open_alerts(
        alerts.filter(F.col("attrition_score") >= HIGH_RISK)
    )
    return at_risk.select(
        "employee_id", F.col("top_open_score").alias("attrition_score")
    )
