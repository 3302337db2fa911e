"""A CDC batch may scan and rewrite its target tables, but must not shuffle them."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from crewmart.jobs import incremental
from crewmart.operators import joins, numbering
from crewmart.schemas import ATTENDANCE, REVIEW
from crewmart.sources.tables import SourceTables
from crewmart.storage.store import Store, Table
from crewmart.warehouse import layout
from crewmart.warehouse.merging import carry_into_star, merge_changes
from crewmart.warehouse.restating import restate, read_restatement_log
from crewmart.warehouse.setup import prepare_warehouse
from tests.support import (
    assert_matches_sql,
    get_query_plan,
    settings,
    shuffle_sizes,
    write_tables,
)

RECORD_COUNT = 900


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write one synthetic employee's attendance, with sparse changes and one new record."""
    return write_tables(
        tmp_path,
        department=[(1, "Sales")],
        employee=[(7, "Ana", None, "Sales")],
        attendance=[
            (id_, 7, "2025-03-31", "PRESENT", 8) for id_ in range(1, RECORD_COUNT + 1)
        ],
        attendance_changes=[
            (1, "2025-04-01", "INSERT", False, 1, 7, "2025-04-01", "PRESENT", 6),
            (2, "2025-04-01", "DELETE", False, 2),
            *(
                (id_, "2025-04-01", "INSERT", False, id_, 7, "2025-03-31", "ABSENT", 0)
                for id_ in range(21, RECORD_COUNT + 2, 20)
            ),
        ],
    )


@contextmanager
def only_the_batch_shuffled(spark, monkeypatch):
    """Assert that every shuffle has fewer than 10% of the table's rows.

    Automatic broadcast joins are disabled to simulate a batch too large to broadcast.
    """
    broadcast_disabled = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with broadcast_disabled, shuffle_sizes(monkeypatch) as row_counts:
        yield
    assert 0 < max(row_counts) < RECORD_COUNT / 10


def test_restatement_avoids_full_shuffle_of_fact_and_raw_tables(
    spark, data_dir, monkeypatch
):
    source = SourceTables(spark, data_dir)
    changes = {entity: source.changes(entity) for entity in (ATTENDANCE, REVIEW)}
    warehouse = prepare_warehouse(source, None, layout.STAR_TABLES)
    with warehouse.update() as update:
        merge_changes(update, changes)
        with only_the_batch_shuffled(spark, monkeypatch):
            restate(update, changes)
    assert_matches_sql(
        read_restatement_log(warehouse.snapshot()), "restate_facts", data_dir
    )


def test_ascending_ids_compress_to_under_one_byte_each(spark, tmp_path):
    table = Table(
        "core", "ids", {"id": "bigint", "half": "bigint"}, partition_by=("half",)
    )
    with Store(spark, str(tmp_path)).update() as update:
        stored_df = update.append(
            table, spark.range(200_000).selectExpr("id", "id % 2 AS half")
        )
    assert stored_df.where("id % 2 = half").count() == 200_000
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 200_000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_monthly_report_shuffles_only_changed_records(spark, data_dir, monkeypatch):
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(source, None, [layout.MONTHLY_ATTENDANCE])
    with warehouse.update() as update, only_the_batch_shuffled(spark, monkeypatch):
        merge_changes(update, {ATTENDANCE: source.changes(ATTENDANCE)})
    report_df = warehouse.read(layout.MONTHLY_ATTENDANCE)
    assert_matches_sql(report_df, "stream_attendance_trends", data_dir)


def test_detects_new_records_without_full_fact_table_shuffle(
    spark, data_dir, monkeypatch
):
    source = SourceTables(spark, data_dir)
    warehouse = prepare_warehouse(source, None, [layout.FACT_ATTENDANCE])
    with warehouse.update() as update, only_the_batch_shuffled(spark, monkeypatch):
        carry_into_star(update, {ATTENDANCE: source.changes(ATTENDANCE)})
    ids = [
        fact.attendance_id for fact in warehouse.read(layout.FACT_ATTENDANCE).collect()
    ]
    assert sorted(ids) == list(range(1, RECORD_COUNT + 2))


def test_key_assignment_scales_ranges_beyond_shuffle_partition_count(
    spark, monkeypatch
):
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", 1000, raising=False)
    numbered_df = numbering.assign_ordered_keys(
        spark.range(40_000), "number", ["id"]
    ).rows
    result_pdf = numbered_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (result_pdf.number == result_pdf.id + 1).all()
    assert result_pdf.task.value_counts().max() < 2000


@pytest.mark.parametrize(
    ("key", "join"), [("id", "ShuffledHashJoin"), ("id % 2", "SortMergeJoin")]
)
def test_lookup_uses_sort_merge_join_only_for_oversized_partitions(
    spark, monkeypatch, key, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 4000)
    lookup = joins.LookupTable(spark.range(1000).selectExpr(f"{key} AS id"), "id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert join in get_query_plan(lookup.join_to(spark.range(5000)))


def test_merge_shuffles_only_changed_records(spark, data_dir, monkeypatch):
    with only_the_batch_shuffled(spark, monkeypatch):
        merged_df = incremental.merge_attendance_changes(spark, data_dir)
    assert_matches_sql(merged_df, "merge_attendance_changes", data_dir)
