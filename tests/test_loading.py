"""Tests for file ingestion. Staged files are synthetic, and some are deliberately malformed."""

import datetime
import os
import random
from decimal import Decimal

import pytest

from crewmart.jobs import deliveries, loads, standing_loads
from crewmart.schemas import ATTENDANCE, EMPLOYEE
from crewmart.sources import stage as stage_module
from crewmart.sources.loads import BULK_DOCUMENT_LOAD
from crewmart.sources.stage import FileRule, FolderStage, open_stage
from crewmart.warehouse.catalog import open_warehouse
from crewmart.warehouse.layout import LOAD_HISTORY, QUARANTINE, RAW, UNPACKED_DOCUMENTS
from crewmart.warehouse.loading import load_files
from tests.awkward_tables import generate_edge_case_files
from tests.support import (
    assert_matches_sql,
    append_table_file,
    collect_sorted_rows,
    build_staged_file_rows,
    write_tables,
)


def write_files(folder, files: dict[str, str]) -> str:
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def test_bulk_load_quarantines_bad_records_and_skips_loaded_files(
    spark, tmp_path, warehouse_dir
):
    lines = ["header", '1, "7" ,2025-1-2,N/A,7.125,extra', "", "2,7,2025-02-30", ",7"]
    text = "\r\n".join([*lines, "3" + "," * 30_000])
    data_dir = write_tables(
        tmp_path, staged_file=build_staged_file_rows({"attendance.csv/a.csv": text})
    )
    loads.load_attendance_csv(spark, data_dir, warehouse_dir)
    append_table_file(
        data_dir,
        "staged_file",
        build_staged_file_rows({"attendance.csv/b.csv": "header\n4"}),
    )

    assert collect_sorted_rows(
        loads.load_attendance_csv(spark, data_dir, warehouse_dir)
    ) == [
        (1, 7, datetime.date(2025, 1, 2), None, Decimal("7.13")),
        (3, None, None, None, None),
        (4, None, None, None, None),
    ]
    warehouse = open_warehouse(spark, warehouse_dir)
    assert collect_sorted_rows(
        warehouse.read(QUARANTINE).drop("target_table", "file_path")
    ) == [
        (4, "attendance_date", "BAD_DATE", "2,7,2025-02-30"),
        (5, "attendance_id", "MISSING", ",7"),
    ]
    history_df = warehouse.read(LOAD_HISTORY)
    assert collect_sorted_rows(
        history_df.select("file_path", "rows_loaded", "load_status")
    ) == [
        ("attendance.csv/a.csv", 2, "PARTIALLY_LOADED"),
        ("attendance.csv/b.csv", 1, "LOADED"),
    ]


def test_bulk_load_attaches_metadata_to_loaded_employees(
    spark, tmp_path, warehouse_dir
):
    files = {
        "employees.csv": "header\n1,Ana\n2,Bo",
        "employee_metadata.json/a.json": '[{"employeeId": 1}]',
        "employee_metadata.json/cut.json": '[{"employeeId": 2}',
    }
    data_dir = write_tables(tmp_path, staged_file=build_staged_file_rows(files))
    first_run_rows = collect_sorted_rows(
        loads.raw_bulk_load(spark, data_dir, warehouse_dir)
    )
    assert (
        collect_sorted_rows(loads.raw_bulk_load(spark, data_dir, warehouse_dir))
        == first_run_rows
    )

    warehouse = open_warehouse(spark, warehouse_dir)
    metadata_df = warehouse.read(RAW[EMPLOYEE]).select(
        "employee_id", "employee_metadata"
    )
    assert collect_sorted_rows(metadata_df) == [(1, '{"employeeId":1}'), (2, None)]
    quarantine_df = warehouse.read(QUARANTINE).select("file_path", "reason")
    assert collect_sorted_rows(quarantine_df) == [
        ("employee_metadata.json/cut.json", "BAD_JSON")
    ]


def test_bad_json_reviews_are_quarantined(spark, tmp_path, warehouse_dir):
    files = {
        "performance_review_a.json": '[{"reviewId": 1}, 5, {"reviewId": 2, "employeeId": "x"}]',
        "performance_review_b.json": "{}",
    }
    data_dir = write_tables(tmp_path, staged_file=build_staged_file_rows(files))
    assert loads.load_review_json(spark, data_dir, warehouse_dir).count() == 1
    quarantine_df = open_warehouse(spark, warehouse_dir).read(QUARANTINE)
    assert collect_sorted_rows(
        quarantine_df.select("position", "bad_column", "reason")
    ) == [
        (None, None, "BAD_JSON"),
        (1, None, "NOT_AN_OBJECT"),
        (2, "employee_id", "BAD_NUMBER"),
    ]


def test_streaming_load_shares_history_and_skips_files_with_errors(
    spark, tmp_path, warehouse_dir
):
    data_dir = str(tmp_path / "no tables")
    folder = tmp_path / "stage"
    stage_dir = write_files(folder, {"attendance.csv": "header\n1"})
    loads.load_attendance_csv(spark, data_dir, warehouse_dir, stage_dir)
    write_files(folder, {"d=1/attendance_ok.csv": "header\n2"})
    write_files(folder, {"attendance_bad.csv": "header\n3\nx"})
    standing_loads.stream_attendance_files(spark, data_dir, warehouse_dir, stage_dir)
    write_files(
        folder,
        {"attendance_old.csv": "header\n4", "d=1/attendance_ok.csv": "header\n5"},
    )
    os.utime(folder / "attendance_old.csv", (1e9, 1e9))
    attendance_df = standing_loads.stream_attendance_files(
        spark, data_dir, warehouse_dir, stage_dir
    )

    assert collect_sorted_rows(attendance_df.select("attendance_id")) == [
        (1,),
        (2,),
        (4,),
    ]
    quarantine_df = (
        open_warehouse(spark, warehouse_dir)
        .read(QUARANTINE)
        .select("record_text", "reason")
    )
    assert collect_sorted_rows(quarantine_df) == [
        ("3", "FILE_SKIPPED"),
        ("x", "BAD_NUMBER"),
    ]
    (pending_file,) = deliveries.unloaded_files(
        spark, data_dir, warehouse_dir, stage_dir
    ).collect()
    assert (pending_file.file_path, pending_file.file_state) == (
        "d=1/attendance_ok.csv",
        "REWRITTEN",
    )


def test_keeps_last_document_by_path_regardless_of_arrival_order(
    spark, tmp_path, warehouse_dir
):
    data_dir = write_tables(tmp_path, employee=[(1,), (1,)])
    for name, years, expected in [("b", 2, 2), ("a", 1, 2), ("c", 3, 3)]:
        text = f'[{{"employeeId": 1}}, {{"employeeId": 1, "yearsExperience": {years}}}]'
        append_table_file(
            data_dir,
            "staged_file",
            build_staged_file_rows({f"employee_{name}.json": text}),
        )
        result_df = standing_loads.stream_metadata_files(spark, data_dir, warehouse_dir)
        assert collect_sorted_rows(result_df.select("years_experience")) == [
            (expected,),
            (expected,),
        ]


def test_folder_stage_matches_table_stage(spark, tmp_path):
    files = generate_edge_case_files(random.Random(2))
    files |= {
        f"attendance.csv/{name}.csv": "header\n1\nx"
        for name in ("_late", ".dot", "_a/b/c")
    }
    files |= {"attendance.csv/empty.csv": "", "employee_metadata.json/_empty.json": ""}
    data_dir = write_tables(tmp_path, staged_file=build_staged_file_rows(files))
    stage_dir = write_files(tmp_path / "stage [é] 100%", files)
    for job in (loads.bulk_load_history, deliveries.load_reject_report):
        assert_matches_sql(
            job(spark, data_dir, stage_dir=stage_dir), job.__name__, data_dir
        )
    listings = [
        deliveries.stage_listing(spark, data_dir, location)
        for location in (stage_dir, None)
    ]
    assert collect_sorted_rows(listings[0].drop("staged_at")) == collect_sorted_rows(
        listings[1].drop("staged_at")
    )


def test_json_array_exceeding_variant_size_limit_loads_in_full(spark, tmp_path):
    document = '{"employeeId": 7, "notes": "%s"}' % ("x" * 100_000)
    text = f"[{','.join([document] * 1400)}]"
    stage_dir = write_files(tmp_path / "stage", {"employee_metadata.json": text})
    loaded_df = loads.load_metadata_json(spark, tmp_path, stage_dir=stage_dir)
    assert len(text) > 128 * 1024 * 1024
    assert collect_sorted_rows(loaded_df.select("element_index", "employee_id")) == [
        (i, 7) for i in range(1400)
    ]


def test_metadata_attaches_to_employees_regardless_of_load_order(spark, tmp_path):
    files = {"employee_metadata.json": '[{"employeeId": 1}, {"employeeId": 2}]'}
    data_dir = write_tables(
        tmp_path, employee=[(1,), (3,)], staged_file=build_staged_file_rows(files)
    )
    baseline_rows = collect_sorted_rows(loads.attach_employee_metadata(spark, data_dir))
    warehouse_dir = str(tmp_path / "shared")
    loads.load_metadata_json(spark, data_dir, warehouse_dir)
    enriched_df = loads.attach_employee_metadata(spark, data_dir, warehouse_dir)
    assert (
        collect_sorted_rows(enriched_df) == baseline_rows
        and baseline_rows[0][-1] == '{"employeeId":1}'
    )
    rerun_df = loads.attach_employee_metadata(spark, data_dir, warehouse_dir)
    assert sorted(rerun_df.inputFiles()) == sorted(enriched_df.inputFiles())

    append_table_file(
        data_dir,
        "staged_file",
        build_staged_file_rows({"employees.csv": "header\n2,Bo"}),
    )
    loads.raw_bulk_load(spark, data_dir, warehouse_dir)
    new_hire_df = (
        open_warehouse(spark, warehouse_dir)
        .read(RAW[EMPLOYEE])
        .filter("employee_id = 2")
    )
    assert new_hire_df.first().employee_metadata == '{"employeeId":2}'


@pytest.mark.parametrize(
    "first_job", [loads.attach_employee_metadata, loads.load_department_csv]
)
def test_files_in_source_load_history_are_skipped_regardless_of_job_order(
    spark, tmp_path, warehouse_dir, first_job
):
    files = {"old_attrition.csv": "header\n1,1,50", "attendance.csv": "header\n1"}
    history = [
        ("old_attrition.csv", "ATTRITION_ALERT", "2025-01-01"),
        ("attendance.csv", "ATTENDANCE", "2025-01-01"),
    ]
    data_dir = write_tables(
        tmp_path, staged_file=build_staged_file_rows(files), load_history=history
    )
    first_job(spark, data_dir, warehouse_dir)
    assert standing_loads.stream_alert_files(spark, data_dir, warehouse_dir).isEmpty()
    # This table starts empty, so files listed in the source load history still need loading.
    assert loads.load_attendance_csv(spark, data_dir, warehouse_dir).count() == 1


def test_load_by_pattern_recovers_skipped_file_idempotently(
    spark, tmp_path, warehouse_dir
):
    data_dir = write_tables(
        tmp_path,
        staged_file=build_staged_file_rows({"in/a:1": "h\n1\nx", "in/b": "h\n2"}),
    )
    requests = ["ATTENDANCE:SKIP_FILE:in/.*", "ATTENDANCE:CONTINUE:in/(a:1|b)"]
    for _ in range(2):
        result_df = loads.load_by_pattern(
            spark, data_dir, warehouse_dir, requests=requests
        )
        assert collect_sorted_rows(
            result_df.select("request_no", "file_path", "rows_loaded")
        ) == [
            (1, "in/a:1", 0),
            (1, "in/b", 1),
            (2, "in/a:1", 1),
        ]
    warehouse = open_warehouse(spark, warehouse_dir)
    assert collect_sorted_rows(
        warehouse.read(RAW[ATTENDANCE]).select("attendance_id")
    ) == [(1,), (2,)]
    assert collect_sorted_rows(warehouse.read(QUARANTINE).select("record_text")) == [
        ("x",)
    ]
    with pytest.raises(ValueError, match="TARGET:ON_ERROR:PATTERN"):
        loads.load_by_pattern(spark, data_dir, requests=["ATTENDANCE:ABORT:.*"])


def test_history_audit_reports_skipped_file_without_reading_stage(
    spark, tmp_path, warehouse_dir
):
    stage_dir = write_files(tmp_path / "stage", {"attendance_bad.csv": "header\n3\nx"})
    standing_loads.stream_attendance_files(
        spark, write_tables(tmp_path), warehouse_dir, stage_dir
    )
    audit_df = deliveries.load_history_audit(spark, warehouse_dir)
    assert collect_sorted_rows(audit_df.drop("loaded_at")) == [
        ("ATTENDANCE", "attendance_bad.csv", "feed_attendance", 2, 0, 1, "LOAD_FAILED")
    ]
    assert not any(
        "stage" in path.rpartition(tmp_path.name)[2] for path in audit_df.inputFiles()
    )
    as_of = audit_df.first().loaded_at + datetime.timedelta(minutes=5)
    for minutes, expected in [(5, 1), (4, 0)]:
        recent_df = deliveries.load_history_audit(
            spark, warehouse_dir, ["ATTENDANCE"], as_of, minutes
        )
        assert recent_df.count() == expected
    assert deliveries.load_history_audit(spark, warehouse_dir, ["EMPLOYEE"]).isEmpty()


@pytest.mark.parametrize("kind", ["table", "folder"])
def test_splitting_large_file_preserves_line_numbers(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(stage_module, "MAX_WHOLE_FILE_BYTES", 1000)
    lines = ["é" * (number % 90) for number in range(9000)] + ["long" * 1000, "last"]
    files = {"a b+é%20[1].csv": "\r\n".join(lines), "small.csv": "only"}
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    if kind == "table":
        stage = open_stage(
            session, write_tables(tmp_path, staged_file=build_staged_file_rows(files))
        )
    else:
        stage = FolderStage(session, write_files(tmp_path, files))
    expected = [
        ("a b+é%20[1].csv", number, line) for number, line in enumerate(lines, 1)
    ]
    assert collect_sorted_rows(stage.lines(stage.files())) == [
        *expected,
        ("small.csv", 1, "only"),
    ]


def test_load_opens_only_matching_files(spark, tmp_path):
    stage_dir = write_files(
        tmp_path / "stage", {"employee_metadata.json": '[{"employeeId": 1}]'}
    )
    stage = FolderStage(spark, stage_dir)
    files_df = stage.files()
    unreadable_df = files_df.replace("employee_metadata.json", "attendance.csv")
    with open_warehouse(spark).update() as update:
        load_files(update, stage, files_df.union(unreadable_df), [BULK_DOCUMENT_LOAD])
    assert update.read(UNPACKED_DOCUMENTS).count() == 1


def test_missing_table_raises_before_publishing(spark, tmp_path, warehouse_dir):
    with pytest.raises(FileNotFoundError, match="attendance.parquet"):
        standing_loads.stream_attendance_files(spark, str(tmp_path), warehouse_dir)
    assert not open_warehouse(spark, warehouse_dir).snapshot().tables()


def test_file_filter_pattern_must_match_full_path(spark, tmp_path):
    files = dict.fromkeys(["in/a1.csv", "in/a1.csv.bak", "in/b.csv", "out/a2.csv"], "")
    stage = open_stage(
        spark, write_tables(tmp_path, staged_file=build_staged_file_rows(files))
    )
    matched_df = stage.files().filter(
        FileRule(prefix="in/", pattern=r".*a\d[.]csv").matches()
    )
    assert collect_sorted_rows(matched_df.select("file_path")) == [("in/a1.csv",)]


def test_load_audit_accepts_target_table_and_reference_time(spark, tmp_path):
    times = ["10:59:59", "11:00:00", "12:00:00", "12:00:01"]
    history = [(time, "ATTENDANCE", f"2025-04-01 {time}") for time in times]
    files = build_staged_file_rows({times[1]: "header\n1\nx"})
    data_dir = write_tables(tmp_path, load_history=history, staged_file=files)
    noon = datetime.datetime(2025, 4, 1, 12)
    audit_df = deliveries.load_audit_last_hour(
        spark, data_dir, target_table="ATTENDANCE", now=noon
    )
    assert collect_sorted_rows(audit_df.select("file_path", "load_status")) == [
        ("11:00:00", "PARTIALLY_LOADED"),
        ("12:00:00", "NOT_STAGED"),
    ]
