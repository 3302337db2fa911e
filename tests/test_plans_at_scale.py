"""Tests for the physical plan optimizations that jobs need to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from crewmart.jobs import insights, marts, star
from crewmart.operators.joins import join_summary
from crewmart.plans import marts as mart_plans
from crewmart.plans import views
from crewmart.schemas import ALERT, EMPLOYEE, REVIEW
from crewmart.sources.tables import read_tables
from tests.support import get_query_plan, settings

# These thresholds make Spark plan small tables as if they were too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def with_employee_skew(df):
    """Assign most rows to one employee and spread them across multiple input partitions."""
    employee_id = F.when(F.hash(*df.columns) % 5 != 0, 1000).otherwise(
        F.col("employee_id")
    )
    return df.withColumn("employee_id", employee_id).repartition(8)


def get_executed_plan(df) -> str:
    df.collect()
    return get_query_plan(df)


@pytest.mark.parametrize(
    ("report", "entity"),
    [
        (views.employee_performance, REVIEW),
        (views.attrition_analysis, ALERT),
        (mart_plans.attrition_risk, ALERT),
    ],
)
def test_report_uses_skew_join_for_hot_employee_id(spark, sample_dir, report, entity):
    employee_df, records_df = read_tables(spark, sample_dir, EMPLOYEE, entity)
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_executed_plan(
            report(employee_df, with_employee_skew(records_df))
        )


def test_join_summary_uses_skew_join_for_hot_key(spark, sample_dir):
    reviews_df = with_employee_skew(*read_tables(spark, sample_dir, REVIEW))
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join_summary(
            reviews_df, reviews_df.groupBy("employee_id").count(), ["employee_id"]
        )
        assert "skew=true" in get_executed_plan(joined_df)


def test_department_kpi_prunes_unused_columns(spark, sample_dir):
    plan = get_query_plan(marts.department_kpi(spark, sample_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "department_name:string",
        "employee_id:bigint,department:string",
        "employee_id:bigint,performance_score:decimal(3,1)",
        "employee_id:bigint,working_hours:decimal(4,2)",
    ]


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    performance_plan = get_query_plan(marts.employee_performance(spark, sample_dir))
    assert "EqualTo(employee_status,ACTIVE)" in performance_plan
    attendance_plan = get_query_plan(star.star_week_attendance(spark, sample_dir))
    assert "GreaterThanOrEqual(attendance_date,2025-01-01)" in attendance_plan


def test_top_performers_applies_partial_window_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(insights.department_top_performers(spark, sample_dir))
    assert "row_number(), 3, Partial" in plan
