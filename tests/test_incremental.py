"""Incremental jobs must match the single-batch result regardless of arrival order or failures."""

import datetime
import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from crewmart.jobs import builds, incremental, loads, standing_loads
from crewmart.jobs import star as star_jobs
from crewmart.schemas import ALERT, ATTENDANCE, CDC_ENTITIES
from crewmart.sources.tables import SourceTables
from crewmart.storage.files import Folder
from crewmart.streaming import feeds
from crewmart.streaming.runner import TriggerConfig
from crewmart.warehouse import layout
from crewmart.warehouse.catalog import open_warehouse
from crewmart.warehouse.merging import STAR_FEEDS, run_cycle
from crewmart.warehouse.reports import MATERIALIZED_REPORTS
from crewmart.warehouse.setup import prepare_warehouse
from crewmart.warehouse.star import check_star, read_cycle_log
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_table_file,
    collect_sorted_rows,
    run_sql,
    build_staged_file_rows,
    write_tables,
    written_plans,
)

TABLES = generate_edge_case_tables(seed=3)
FEEDS = [entity.feed for entity in CDC_ENTITIES]

# One synthetic employee in one department.
STAFF_TABLES = {"department": [(1, "Sales")], "employee": [(7, "Ana", None, "Sales")]}


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write the edge-case tables with empty CDC feeds."""
    return write_tables(tmp_path, **(TABLES | dict.fromkeys(FEEDS, ())))


def append_half_of_feeds(data_dir: str, half_index: int) -> None:
    """Append half of each CDC feed.

    Feeds are randomly ordered, so the second half has late changes and duplicates from the first.
    """
    for feed in FEEDS:
        append_table_file(data_dir, feed, TABLES[feed][half_index::2])


def insert(change_id: int, day: int, *row_image) -> tuple:
    return (change_id, datetime.datetime(2025, 4, day), "INSERT", False, *row_image)


@contextmanager
def stopped(monkeypatch, after_publishing: bool):
    """Inject an error just before or after the stream's first commit and expect it to fail."""
    original_create_text = Folder.create_text

    def inject_failure(folder, name, text):
        if after_publishing:
            original_create_text(folder, name, text)
        raise InterruptedError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Folder, "create_text", inject_failure)
        yield


def assert_star_schema_integrity(warehouse) -> None:
    for stats in check_star(warehouse.snapshot()).collect():
        assert (stats.distinct_keys, stats.orphan_rows) == (stats.row_count, 0), stats
        if stats.row_count and stats.object_name != "dim_date":
            assert (stats.min_key, stats.max_key) == (1, stats.row_count), stats


def test_materialized_reports_reflect_all_feeds_after_restart(
    spark, data_dir, monkeypatch
):
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(
        source, None, [report.table for report in MATERIALIZED_REPORTS]
    )
    append_half_of_feeds(data_dir, 0)
    with stopped(monkeypatch, after_publishing=True):
        feeds.keep_reports_current(warehouse, source, CDC_ENTITIES)
    append_half_of_feeds(data_dir, 1)
    feeds.keep_reports_current(warehouse, source, CDC_ENTITIES)

    for report in MATERIALIZED_REPORTS:
        raw_dfs = [warehouse.read(layout.RAW[entity]) for entity in report.inputs]
        recomputed_df = report.define(*raw_dfs).select(*report.table.columns)
        assert collect_sorted_rows(warehouse.read(report.table)) == collect_sorted_rows(
            recomputed_df
        )
    for table in layout.STANDARD_REPORTS:
        assert_matches_sql(warehouse.read(table), f"refresh_{table.name}", data_dir)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_changes_are_counted_exactly_once_after_restart(
    spark, data_dir, warehouse_dir, monkeypatch, after_publishing
):
    append_half_of_feeds(data_dir, 0)
    incremental.stream_change_activity(spark, data_dir, warehouse_dir)
    append_half_of_feeds(data_dir, 1)
    with stopped(monkeypatch, after_publishing):
        incremental.stream_change_activity(spark, data_dir, warehouse_dir)
    counts_df = incremental.stream_change_activity(spark, data_dir, warehouse_dir)
    assert_matches_sql(counts_df, "stream_change_activity", data_dir)


def test_processes_backlog_one_file_per_batch(spark, data_dir):
    append_half_of_feeds(data_dir, 0)
    append_half_of_feeds(data_dir, 1)
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(source, None, [layout.TOP_ALERT])
    feeds.keep_reports_current(
        warehouse, source, [ALERT], TriggerConfig(files_per_batch=1)
    )
    assert_matches_sql(warehouse.read(layout.TOP_ALERT), "stream_top_alert", data_dir)


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(source, None, [layout.TOP_ALERT])
    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(interval="200 milliseconds")
        future = pool.submit(
            feeds.keep_reports_current, warehouse, source, [ALERT], trigger
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for alert_id, score in [(1, 30), (2, 80)]:
                append_table_file(
                    data_dir, "alert_changes", [insert(alert_id, 1, alert_id, 7, score)]
                )
                # The first call may return after a poll that started before the file was written.
                for _ in range(2):
                    query.processAllAvailable()
                assert warehouse.read(layout.TOP_ALERT).first().alert_id == alert_id
        finally:
            query.stop()
    future.result()


def test_late_change_does_not_overwrite_newer_record(spark, data_dir, warehouse_dir):
    for half_index in (0, 1):
        append_half_of_feeds(data_dir, half_index)
        merged_df = incremental.merge_attendance_changes(spark, data_dir, warehouse_dir)
    assert_matches_sql(merged_df, "merge_attendance_changes", data_dir)
    replayed_df = incremental.merge_attendance_changes(spark, data_dir, warehouse_dir)
    assert sorted(replayed_df.inputFiles()) == sorted(merged_df.inputFiles())


def test_dimension_surrogate_keys_are_stable_across_batches(
    spark, data_dir, warehouse_dir
):
    append_half_of_feeds(data_dir, 0)
    rows_before = collect_sorted_rows(
        incremental.stream_dim_employee(spark, data_dir, warehouse_dir)
    )
    append_half_of_feeds(data_dir, 1)
    append_table_file(
        data_dir, "employee_changes", [insert(1000, 9, -100, "Sorts first")]
    )
    rows_after = collect_sorted_rows(
        incremental.stream_dim_employee(spark, data_dir, warehouse_dir)
    )

    assert [row[:2] for row in rows_after[: len(rows_before)]] == [
        row[:2] for row in rows_before
    ]
    assert [row[0] for row in rows_after] == list(range(1, len(rows_after) + 1))
    _, expected = run_sql("stream_dim_employee", data_dir)
    assert_same_rows([row[1:] for row in rows_after], [row[1:] for row in expected])


def test_facts_are_appended_once_across_batches(spark, data_dir, warehouse_dir):
    sorted_changes = sorted(TABLES["review_changes"], key=lambda change: change[0])
    append_table_file(data_dir, "review_changes", sorted_changes[:40])
    rows_before = collect_sorted_rows(
        incremental.stream_fact_performance(spark, data_dir, warehouse_dir)
    )
    append_table_file(data_dir, "review_changes", sorted_changes[30:])
    rows_after = collect_sorted_rows(
        incremental.stream_fact_performance(spark, data_dir, warehouse_dir)
    )

    _, expected = run_sql("stream_fact_performance", data_dir)
    assert (
        0 < len(rows_before) < len(rows_after)
        and rows_after[: len(rows_before)] == rows_before
    )
    assert [row[0] for row in rows_after] == sorted(row[0] for row in expected)
    assert_same_rows([row[1:] for row in rows_after], [row[1:] for row in expected])


def test_early_arriving_fact_stays_pending_until_employee_arrives(spark, tmp_path):
    early_fact = insert(1, 1, 70, 7, "2025-04-01", "PRESENT")
    data_dir = write_tables(
        tmp_path, department=[(1, "Sales")], attendance_changes=[early_fact]
    )
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(source, None, layout.STAR_TABLES)
    run_cycle(warehouse, source, until=datetime.datetime(2025, 4, 2))
    run_cycle(warehouse, source, until=datetime.datetime(2025, 4, 2))
    assert collect_sorted_rows(read_cycle_log(warehouse.snapshot())) == [
        ("fact_attendance", 70, 7, 1, None, None)
    ]

    append_table_file(
        data_dir, "employee_changes", [insert(1, 3, 7, "Ana", None, "Sales")]
    )
    feeds.sync_star(open_warehouse(spark, warehouse.root), source, STAR_FEEDS)
    assert collect_sorted_rows(read_cycle_log(warehouse.snapshot())) == [
        ("fact_attendance", 70, 7, 1, 2, "Sales")
    ]
    facts_df = warehouse.read(layout.FACT_ATTENDANCE)
    assert collect_sorted_rows(facts_df) == [(1, 70, 1, 1, 20250401, "PRESENT", None)]
    assert_star_schema_integrity(warehouse)


def test_department_load_resolves_pending_facts(spark, tmp_path, warehouse_dir):
    data_dir = write_tables(
        tmp_path,
        employee=[(7, "Ana", None, "Sales")],
        review_changes=[insert(1, 1, 70, 7, None, 9)],
        staged_file=build_staged_file_rows({"departments.csv": "header\n1,Sales"}),
    )
    incremental.new_changes_to_marts(spark, data_dir, warehouse_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    assert warehouse.read(layout.FACT_PERFORMANCE).isEmpty()

    loads.load_department_csv(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(warehouse.read(layout.FACT_PERFORMANCE)) == [
        (1, 70, 1, 1, None, 9, None)
    ]
    assert collect_sorted_rows(warehouse.read(layout.DEPT_PERFORMANCE)) == [
        ("Sales", 1, 9, 0, 1)
    ]


def test_cycle_skips_processed_files_and_pushes_down_id_range(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, **STAFF_TABLES, performance_review=[(1, 7)])
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(source, None, [layout.FACT_PERFORMANCE])
    append_table_file(data_dir, "review_changes", [insert(2, 4, 2, 7)])
    processed_files = list((tmp_path / "review_changes.parquet").iterdir())
    append_table_file(
        data_dir, "review_changes", [insert(3, 4, 3, 7), insert(9, 5, 900, 7)]
    )
    run_cycle(
        warehouse,
        source,
        until=datetime.datetime.fromisoformat("2025-04-05T02:00+02:00"),
    )

    # Deliberately corrupt the fully processed files so that rereading one would fail.
    for file in processed_files:
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    late_change = insert(1, 1, 500, 7)
    append_table_file(data_dir, "review_changes", [late_change])
    with written_plans(monkeypatch) as writes:
        run_cycle(warehouse, source)

    log_df = read_cycle_log(warehouse.snapshot()).select("source_id", "loaded_cycle")
    assert collect_sorted_rows(log_df) == [(2, 1), (3, 1), (500, 2), (900, 2)]
    plans = "".join(plan for _, plan in writes)
    pushed_filters = re.findall(
        r"Location: .*/core/fact_performance/.*\nPushedFilters: (.*)", plans
    )
    assert pushed_filters and all(
        "LessThanOrEqual(review_id,500)" in filters for filters in pushed_filters
    )
    assert "rangepartitioning" not in plans


def test_late_arriving_first_insert_replaces_pending_record(
    spark, tmp_path, warehouse_dir
):
    data_dir = write_tables(
        tmp_path, **STAFF_TABLES, review_changes=[insert(5, 2, 70, 99, None, 9)]
    )
    assert incremental.stream_fact_performance(spark, data_dir, warehouse_dir).isEmpty()
    first_insert = insert(1, 1, 70, 7, None, 3)
    last_insert = insert(6, 3, 70, 7, None, 1)
    append_table_file(data_dir, "review_changes", [first_insert, last_insert])
    facts_df = incremental.stream_fact_performance(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(facts_df.select("review_id", "performance_score")) == [
        (70, 3)
    ]


def test_building_one_star_table_does_not_rewrite_others(
    spark, tmp_path, warehouse_dir
):
    attendance_inserts = [
        insert(1, 1, 70, 3, "2025-04-01"),
        insert(2, 1, 71, 99, "2025-04-01"),
    ]
    employee_insert = insert(1, 1, 3, "Bo", None, "Sales")
    data_dir = write_tables(
        tmp_path,
        **STAFF_TABLES,
        employee_changes=[employee_insert],
        attendance_changes=attendance_inserts,
    )
    incremental.stream_core_cycle(spark, data_dir, warehouse_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    other_tables = [
        layout.DIM_EMPLOYEE,
        layout.FACT_ATTENDANCE,
        layout.PENDING[ATTENDANCE],
    ]
    paths_before = list(map(warehouse.snapshot().paths, other_tables))

    star_jobs.dim_date(spark, data_dir, warehouse_dir)
    star_jobs.fact_performance(spark, data_dir, warehouse_dir)
    assert list(map(warehouse.snapshot().paths, other_tables)) == paths_before
    assert warehouse.read(layout.PENDING[ATTENDANCE]).count() == 1
    assert_star_schema_integrity(warehouse)


def test_restatement_corrects_only_changed_facts_exactly_once(
    spark, tmp_path, warehouse_dir
):
    attendance_values = ("2025-03-31", "PRESENT", 8)
    changes = [
        insert(1, 1, 2, 7, "2025-05-02", "PRESENT", 6),
        (2, "2025-04-01", "DELETE", False, 3),
        insert(3, 1, 4, 99, *attendance_values),
        insert(4, 1, 1, 7, *attendance_values),
    ]
    rows = [(attendance_id, 7, *attendance_values) for attendance_id in range(1, 6)]
    data_dir = write_tables(
        tmp_path, **STAFF_TABLES, attendance=rows, attendance_changes=changes
    )
    expected = [(2, "REPLACED", 1, 1, 8, 6), (3, "REMOVED", 1, 0, 8, None)]
    expected.append((4, "REPLACED", 1, 0, 8, None))
    log_df = incremental.restate_facts(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(log_df.drop("fact_table")) == expected

    append_table_file(
        data_dir, "employee_changes", [insert(1, 2, 99, "Bo", None, "Sales")]
    )
    log_df = incremental.restate_facts(spark, data_dir, warehouse_dir)
    assert collect_sorted_rows(log_df.drop("fact_table")) == expected
    snapshot = open_warehouse(spark, warehouse_dir).snapshot()
    facts_df = snapshot.read(layout.FACT_ATTENDANCE).select(
        "attendance_key", "attendance_id"
    )
    assert collect_sorted_rows(facts_df) == [(1, 1), (5, 5), (6, 2), (7, 4)]
    assert not any(stats.orphan_rows for stats in check_star(snapshot).collect())


def test_incremental_cycle_is_idempotent(spark, tmp_path, warehouse_dir):
    data_dir = write_tables(tmp_path, **TABLES)
    incremental.incremental_core_cycle(spark, data_dir, warehouse_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    rows_before = [
        collect_sorted_rows(warehouse.read(table)) for table in layout.STAR_TABLES
    ]
    log_df = incremental.incremental_core_cycle(spark, data_dir, warehouse_dir)

    assert [
        collect_sorted_rows(warehouse.read(table)) for table in layout.STAR_TABLES
    ] == rows_before
    assert_matches_sql(log_df, "incremental_core_cycle", data_dir)
    assert_star_schema_integrity(warehouse)


def test_replayed_files_load_exactly_once_per_layer(
    spark, data_dir, warehouse_dir, monkeypatch
):
    tables = [layout.LOAD_HISTORY, *layout.STAR_TABLES, *layout.STANDARD_REPORTS]
    warehouse = prepare_warehouse(SourceTables(spark, data_dir), warehouse_dir, tables)
    with stopped(monkeypatch, after_publishing=True):
        standing_loads.new_files_to_marts(spark, data_dir, warehouse_dir)
    counts_df = standing_loads.new_files_to_marts(spark, data_dir, warehouse_dir)

    _, expected = run_sql("new_files_to_marts", data_dir)
    assert any(
        name.startswith("fact") and before < after for name, before, after in expected
    )
    assert_same_rows(
        counts_df.collect(), [(name, after, after) for name, _, after in expected]
    )
    assert_star_schema_integrity(warehouse)


def test_reassigning_dimension_keys_rebuilds_dependent_facts(
    spark, tmp_path, warehouse_dir
):
    data_dir = write_tables(
        tmp_path,
        department=[(1, "Sales")],
        employee=[(7, "Ana", None, "Sales")],
        performance_review=[(70, 7)],
    )
    builds.core_star_build(spark, data_dir, warehouse_dir)
    append_table_file(data_dir, "employee", [(3, "Sorts first")])
    star_jobs.dim_employee(spark, data_dir, warehouse_dir)
    facts_df = open_warehouse(spark, warehouse_dir).read(layout.FACT_PERFORMANCE)
    assert collect_sorted_rows(facts_df.select("review_id", "employee_key")) == [
        (70, 2)
    ]
