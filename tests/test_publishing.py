"""Tests for full builds, catalog views, role extracts and the CLI. Employee data is synthetic."""

import datetime
import re
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crewmart import cli
from crewmart.jobs import builds, incremental, marts, quality, salaries, star
from crewmart.plans.access import HR_ANALYST
from crewmart.schemas import EMPLOYEE
from crewmart.sources.tables import SourceTables
from crewmart.warehouse.catalog import open_warehouse, get_visible_objects
from crewmart.warehouse.extracts import get_latest_extract_path
from crewmart.warehouse.layout import DIM_EMPLOYEE, STANDARD_REPORTS
from crewmart.warehouse.merging import merge_changes
from crewmart.warehouse.setup import prepare_warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    append_table_file,
    get_query_plan,
    collect_sorted_rows,
    build_staged_file_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tables"), **generate_edge_case_tables()
    )


def test_interrupted_build_preserves_previous_warehouse(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    files = {
        "departments.csv": "header\n1,Sales",
        "employees.csv/a.csv": "header\n1,Ana,,Sales",
    }
    data_dir = write_tables(tmp_path, staged_file=build_staged_file_rows(files))

    def get_headcount():
        return collect_sorted_rows(
            marts.department_kpi(spark, warehouse_dir).select("total_employees")
        )

    def interrupt_build(*_):
        raise InterruptedError

    builds.warehouse_full_build(spark, data_dir, warehouse_dir)
    append_table_file(
        data_dir,
        "staged_file",
        build_staged_file_rows({"employees.csv/b.csv": "header\n2,Bo,,Sales"}),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(builds, "build_tables", interrupt_build)
        builds.warehouse_full_build(spark, data_dir, warehouse_dir)
    assert get_headcount() == [(1,)]

    rebuilt_df = builds.warehouse_full_build(spark, data_dir, warehouse_dir)
    assert get_headcount() == [(2,)]
    assert_matches_sql(rebuilt_df, "warehouse_full_build", data_dir)


def test_published_views_and_updates_are_visible_across_sessions(
    spark, tmp_path, warehouse_dir
):
    change = (1, "2025-04-01", "INSERT", False, 5, 1, 80)
    data_dir = write_tables(
        tmp_path,
        department=[(1, "Sales")],
        employee=[(1, "Ana", None, "Sales", None, None, 900)],
        alert_changes=[change],
    )
    builds.mart_publish(spark, data_dir, warehouse_dir)
    reader = spark.newSession()
    assert reader.table("mart.attrition_analysis").isEmpty()

    incremental.stream_top_alert(spark.newSession(), data_dir, warehouse_dir)
    for database, report in product(["mart", "hr_analyst_mart"], ["analysis", "risk"]):
        result_df = reader.sql(
            f"SELECT employee_name, risk_level FROM {database}.attrition_{report}"
        )
        assert collect_sorted_rows(result_df) == [("Ana", "Critical Risk")]
    assert reader.table("raw.employee").first().salary == 900
    assert reader.table("mart.employee_profile").first().salary == 900
    assert reader.table("hr_analyst_mart.employee_profile").first().salary is None
    assert not reader.catalog.databaseExists("hr_analyst_raw")

    builds.warehouse_full_build(spark, data_dir, warehouse_dir)
    assert reader.table("hr_analyst_core.fact_attendance").isEmpty()
    assert not reader.catalog.tableExists("mart.top_alert")


def test_stale_reports_are_rebuilt_on_next_refresh(spark, data_dir, warehouse_dir):
    source = SourceTables(spark, data_dir)
    with prepare_warehouse(source, warehouse_dir, STANDARD_REPORTS).update() as update:
        merge_changes(update, {EMPLOYEE: source.changes(EMPLOYEE)}, refresh=False)
    refreshed_df = incremental.refresh_dept_performance(spark, data_dir, warehouse_dir)
    assert_matches_sql(refreshed_df, "refresh_dept_performance", data_dir)


def test_republished_extract_is_current_and_readable_as_parquet(
    spark, tmp_path, warehouse_dir
):
    hire = (1, "2025-04-01", "INSERT", False, 3, "Bo")
    data_dir = write_tables(
        tmp_path, department=[(1,)], employee=[(7,)], employee_changes=[hire]
    )
    builds.publish_role_extracts(spark, data_dir, warehouse_dir, str(tmp_path))
    incremental.refresh_attrition_risk(spark, data_dir, warehouse_dir)
    builds.publish_role_extracts(spark, data_dir, warehouse_dir, str(tmp_path))

    extract_path = get_latest_extract_path(spark, str(tmp_path / "hr_analyst"))
    keys = ["employee_key", "employee_id"]
    assert spark.read.parquet(f"{extract_path}/core/dim_department").count() == 1
    assert collect_sorted_rows(
        spark.read.parquet(f"{extract_path}/core/dim_employee")[keys]
    ) == [(1, 3), (2, 7)]
    assert collect_sorted_rows(
        open_warehouse(spark, warehouse_dir).read(DIM_EMPLOYEE)[keys]
    ) == [(1, 7)]


def test_salary_is_masked_in_all_analyst_extract_files(
    spark, data_dir, warehouse_dir, tmp_path
):
    builds.publish_role_extracts(spark, data_dir, warehouse_dir, str(tmp_path))

    def read_salaries(role: str) -> set:
        files = map(pq.ParquetFile, Path(tmp_path, role).rglob("*.parquet"))
        salary_files = [file for file in files if "salary" in file.schema.names]
        return {
            salary
            for file in salary_files
            for salary in file.read()["salary"].to_pylist()
        }

    assert read_salaries("hr_analyst") == {None}
    assert Decimal("50000.01") in read_salaries("hr_admin")
    assert not (tmp_path / "hr_analyst" / "raw").exists()
    assert not get_visible_objects(
        open_warehouse(spark, warehouse_dir).snapshot(), "GUEST"
    )


def test_analyst_cannot_rank_salaries(spark, data_dir):
    assert salaries.salary_position(spark, data_dir, HR_ANALYST).isEmpty()


def test_star_queries_read_stored_tables_and_prune_month_partitions(
    spark, data_dir, warehouse_dir
):
    star.fact_attendance(spark, data_dir, warehouse_dir)
    for job in (star.star_monthly_attendance, star.star_week_attendance):
        assert_matches_sql(job(spark, data_dir, warehouse_dir), job.__name__, data_dir)
    date_range = datetime.date(2024, 12, 1), datetime.date(2024, 12, 30)
    december_df = star.star_week_attendance(spark, data_dir, warehouse_dir, *date_range)
    assert {row.full_date.day for row in december_df.collect()} == {29, 30}
    assert re.search(
        r"PartitionFilters: \[[^\]]*month_key#\d+L <= 202412",
        get_query_plan(december_df),
    )


def test_department_kpi_sorts_by_score_desc_nulls_first(spark, data_dir):
    scores = [
        row.avg_department_score
        for row in marts.department_kpi(spark, data_dir).collect()
    ]
    non_null_scores = [score for score in scores if score is not None]
    assert None in scores and non_null_scores
    assert scores == [None] * scores.count(None) + sorted(non_null_scores, reverse=True)


def test_metadata_preview_returns_five_profile_rows(spark, data_dir):
    profile_df = quality.metadata_profile(spark, data_dir)
    preview_df = quality.metadata_preview(spark, data_dir)
    assert preview_df.count() == 5
    assert preview_df.exceptAll(profile_df).isEmpty()


def test_cli_passes_typed_options(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "days")
    argv = [
        "calendar_range",
        data_dir,
        "--last-day",
        "2025-01-02",
        "--output",
        output_dir,
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert collect_sorted_rows(spark.read.parquet(output_dir).select("date_key")) == [
        (20250101,),
        (20250102,),
    ]
